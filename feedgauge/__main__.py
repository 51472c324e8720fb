"""CLI entry point for ``python -m feedgauge``."""

from feedgauge.cli import main

main()
