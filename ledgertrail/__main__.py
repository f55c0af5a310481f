"""Entry point for `python -m ledgertrail` and for `spark-submit`."""

from ledgertrail.cli import main

if __name__ == "__main__":
    main()
