"""Run the settings-driven job from the command line.

    spark-submit --py-files larder.zip larder/cli.py settings.json

The settings file is read on the driver. Without an argument, the first file
ending in ``config.json`` shipped to the job with ``--files`` is used.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from larder.config import SettingsError
from larder.plans.job import run_job


def shipped_settings() -> str | None:
    """Path of the first ``*config.json`` shipped with ``--files``, if any."""
    root = SparkFiles.getRootDirectory()
    names = sorted(n for n in os.listdir(root) if n.endswith("config.json"))
    return os.path.join(root, names[0]) if names else None


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse arguments, run the job, and return a process exit code (0 ok, 2 rejected settings)."""
    parser = argparse.ArgumentParser(description="JSON Lines recipes in, difficulty report CSV out.")
    parser.add_argument("settings", nargs="?", help="settings JSON file (default: shipped *config.json)")
    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName("larder-job").getOrCreate()
    path = args.settings or shipped_settings()
    if path is None:
        print("no settings file given or shipped", file=sys.stderr)
        return 2
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    try:
        out = run_job(spark, text)
    except SettingsError as err:
        print(f"settings rejected: {err}", file=sys.stderr)
        return 2
    print(f"report written to {out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
