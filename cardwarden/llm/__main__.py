"""Run one corpus job over a folder of Parquet tables."""

import argparse

from cardwarden.llm import jobs
from cardwarden.session import build_session

JOBS = (
    jobs.main_texts,
    jobs.warc_round_trip,
    jobs.quality_verdicts,
    jobs.toxicity_scores,
    jobs.deduplicated_lines,
    jobs.simhash_groups,
    jobs.removed_repeats,
    jobs.borrowed_passages,
    jobs.bpe_round_trip,
    jobs.packed_pieces,
)


def main() -> None:
    parser = argparse.ArgumentParser(prog="cardwarden.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder of Parquet input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args()
    args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
