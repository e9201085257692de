"""Entry point for `python -m gatelag` and for `spark-submit`."""

from gatelag.cli import main

if __name__ == "__main__":
    main()
