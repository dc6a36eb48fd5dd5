"""Entry point for `python -m scoreloom` and `spark-submit`."""

from scoreloom.cli import main

if __name__ == "__main__":
    main()
