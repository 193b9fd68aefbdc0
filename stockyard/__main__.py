"""CLI entry point for `python -m stockyard` and spark-submit."""

from stockyard.cli import main

raise SystemExit(main())
