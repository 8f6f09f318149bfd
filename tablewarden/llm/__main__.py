"""The command line of the text jobs: ``python -m tablewarden.llm <job> <source> [options]``."""

from tablewarden import cli, llm

if __name__ == "__main__":
    raise SystemExit(cli.main(packages=[llm]))
