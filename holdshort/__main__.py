"""Run a job from the command line: python -m holdshort <command> --help."""

from holdshort.cli import main

if __name__ == "__main__":
    main()
