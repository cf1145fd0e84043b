"""Command-line entry point: `python -m tidepress --help`."""

from tidepress.cli import main

if __name__ == "__main__":
    main()
