"""Command-line interface for the corpus jobs: ``python -m farmcredit.llm <job> [options]``."""

from farmcredit.cli import main
from farmcredit.llm import jobs

CORPUS_JOBS = (
    jobs.rate_documents,
    jobs.dedup_lines,
    jobs.dedup_passages,
    jobs.group_near_duplicates,
    jobs.scan_secrets,
    jobs.scan_licenses,
    jobs.count_document_tokens,
    jobs.encode_documents,
    jobs.pack_sequences,
    jobs.search_embeddings,
)

if __name__ == "__main__":
    main(offered={job.__name__: job for job in CORPUS_JOBS})
