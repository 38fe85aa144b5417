"""CLI entry point for `python -m terrafold` and spark-submit."""

from terrafold.cli import main

raise SystemExit(main())
