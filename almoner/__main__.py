"""Entry point for ``python -m almoner``."""

from almoner.cli import main

main()
