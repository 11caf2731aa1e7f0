"""Test the command-line interface of the corpus jobs."""

from farmcredit.cli import build_parser
from farmcredit.llm.__main__ import CORPUS_JOBS
from farmcredit.llm.arrays.minhash import Similarity


def test_parses_options_into_typed_arguments():
    parser = build_parser({job.__name__: job for job in CORPUS_JOBS})
    args = parser.parse_args(
        [
            "group_near_duplicates",
            "--data-dir",
            "in",
            "--similarity",
            '{"threshold": 0.9}',
        ]
    )
    assert args.similarity == Similarity(threshold=0.9)
