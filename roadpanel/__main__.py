"""Entry point for ``python -m roadpanel``."""

from roadpanel.cli import main

main()
