"""Finite-difference gradient checks and padding invariance tests."""

import numpy as np
import pytest

from terrafold.llm import main_text, networks, quality, toxicity

LENGTHS = np.array([5, 2, 4])
SEQUENCE_MASK = np.arange(5)[:, None] < LENGTHS


def random_weights(**shapes):
    rng = np.random.default_rng(7)
    return {name: rng.normal(scale=0.6, size=shape) for name, shape in shapes.items()}


def assert_gradients(loss_fn, params, gradients):
    rng = np.random.default_rng(8)
    for name, array in params.items():
        perturbation = 1e-6 * rng.standard_normal(array.shape)
        loss_delta = loss_fn(params | {name: array + perturbation}) - loss_fn(
            params | {name: array - perturbation}
        )
        assert 2 * (gradients[name] * perturbation).sum() == pytest.approx(
            loss_delta, rel=1e-4
        ), name


def test_attention_gru_gradients():
    params = random_weights(
        feed=(3, 2, 4, 6), recall=(3, 2, 6, 6), heads=(12, 2), bias=1, inputs=(5, 3, 3)
    )
    d_logits = np.array([1.0, -2.0, 0.5])
    gradients, d_inputs = toxicity.attention_forward(
        params, params["inputs"], LENGTHS, learning=True
    )[1](d_logits)
    gradients["inputs"] = d_inputs
    assert_gradients(
        lambda p: toxicity.attention_forward(p, p["inputs"], LENGTHS)[0] @ d_logits,
        params,
        gradients,
    )


def test_block_labeller_gradients():
    params = random_weights(
        feed=(4, 2, 5, 6),
        recall=(4, 2, 6, 6),
        condense=(3, 4),
        condense_bias=4,
        judge=16,
        judge_bias=1,
    )
    batch = random_weights(inputs=(5, 3, 3), pull=(5, 3))
    inputs = batch["inputs"]
    d_logits = batch["pull"] * SEQUENCE_MASK
    gradients = main_text.compute_block_logits(params, inputs, LENGTHS, learning=True)[
        1
    ](d_logits)
    assert_gradients(
        lambda p: (
            main_text.compute_block_logits(p, inputs, LENGTHS)[0] * d_logits
        ).sum(),
        params,
        gradients,
    )


def test_factorisation_machine_pairwise_interactions_and_gradients():
    params = random_weights(bias=1, linear=7, factors=(3, 7))
    dense = random_weights(x=(4, 7))["x"].clip(0)
    vectors = quality.SparseRows(4, *np.nonzero(dense), dense[dense > 0])
    logits, backward = quality.fm_forward(params, vectors)
    interactions = np.triu(params["factors"].T @ params["factors"], k=1)
    assert logits == pytest.approx(
        [params["bias"][0] + x @ params["linear"] + x @ interactions @ x for x in dense]
    )
    d_logits = np.array([1.0, -2.0, 0.5, 3.0])
    assert_gradients(
        lambda p: quality.fm_forward(p, vectors)[0] @ d_logits,
        params,
        backward(d_logits),
    )


@pytest.mark.parametrize(
    "cell, gates", [(networks.gru_cell, 3), (networks.lstm_cell, 4)]
)
def test_hidden_state_uses_both_directions_and_ignores_padding(cell, gates):
    params = random_weights(
        feed=(gates, 2, 4, 6), recall=(gates, 2, 6, 6), inputs=(5, 3, 3)
    )

    def compute_middle_state(perturbed_step):
        inputs = params["inputs"].copy()
        inputs[perturbed_step] += 1
        return networks.bidirectional(cell, params, inputs, LENGTHS, learning=False)[0][
            1, 2
        ]

    unpadded_state = networks.bidirectional(
        cell, params, params["inputs"][:4, 2:], LENGTHS[2:], learning=False
    )[0][1, 0]
    assert [
        np.allclose(compute_middle_state(step), unpadded_state) for step in (0, 3, 4)
    ] == [False, False, True]
