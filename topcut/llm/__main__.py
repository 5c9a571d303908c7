"""Entry point for running a corpus job with ``python -m topcut.llm``."""

from topcut.llm.cli import main

if __name__ == "__main__":
    main()
