"""Run a job with ``python -m lapsewatch`` or ``spark-submit``."""

from lapsewatch.cli import main

if __name__ == "__main__":
    main()
