"""``python -m kinsift.llm <job> <tables> <output>`` writes a job's result as Parquet."""

import argparse

from kinsift.llm import queries
from kinsift.session import build_session

JOBS = {job.__name__: job for job in queries.JOBS}

parser = argparse.ArgumentParser(prog="kinsift.llm")
parser.add_argument("job", choices=JOBS)
parser.add_argument(
    "tables", help="folder with documents, labels or embeddings as <table>.parquet"
)
parser.add_argument("output", help="new folder for the result")
options = parser.parse_args()
JOBS[options.job](build_session(options.job), options.tables).write.parquet(
    options.output
)
