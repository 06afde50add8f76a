"""Entry point for `python -m faultlake` and for `spark-submit`."""

from faultlake.cli import main

if __name__ == "__main__":
    main()
