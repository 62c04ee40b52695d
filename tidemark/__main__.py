"""``python -m tidemark``: list the command-line entry points."""

from __future__ import annotations

import sys

COMMANDS = {
    "tidemark.cli": "batch jobs: text-to-parquet, word-count, append-parquet, rebalance, overwrite-table, "
    "pattern-audit, reset-cursor",
    "tidemark.streaming.lines": "line streams: sliding-word-counts, watermarked-word-counts, sensor-status-counts",
    "tidemark.streaming.records": "record streams: archive, relay, audit, count-commit, consume-audit, document-ids",
}


def main() -> int:
    print("usage: python -m <module> <command> [arguments]  (each command has --help)")
    for module, summary in COMMANDS.items():
        print(f"  {module:28s} {summary}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
