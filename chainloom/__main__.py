"""``python -m chainloom``: the command-line loader."""

from chainloom.cli import main

main()
