"""Command-line entry point for the corpus jobs: ``python -m deskmill.llm``."""

from deskmill.llm.cli import main

if __name__ == "__main__":
    main()
