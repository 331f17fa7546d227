"""Entry point for `python -m loanatlas` and for spark-submit."""

from loanatlas.cli import main

if __name__ == "__main__":
    main()
