"""Downloading files into a landing folder, as a Spark job.

A table of (key, url) requests is spread over tasks, and each file is written by the task
that fetches it: under a temporary name first, renamed when it is complete, so that a failed,
retried or lost task never leaves a part of a file behind under its final name. Every
request gives one status row; a failed download is reported there and stops no other.

A ``Fetch`` answers requests. ``fetch_urls`` asks the network; ``recorded_answers`` replays a
table of what a server answered, as of any time, to rebuild or test a past run.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

FETCHED = pa.schema(
    [("key", pa.string()), ("url", pa.string()), ("path", pa.string()), ("n_bytes", pa.int64()),
     ("sha256", pa.string()), ("error", pa.string())]
)
NO_ANSWER = "no_answer"
CHUNK = 1 << 20

# (requests: key, url; landing folder) -> one row of FETCHED per request.
Fetch = Callable[[DataFrame, str], DataFrame]


def _land(landing: str, url: str, blocks: Iterable[bytes]) -> tuple[str, int, str]:
    """(path, size, digest) of a new file that holds ``blocks``, below a folder of its address."""
    from pyarrow import fs as filesystems

    fs, root = filesystems.FileSystem.from_uri(landing if "://" in landing else f"file://{landing}")
    place = f"{sha256(url.encode()).hexdigest()[:16]}/{posixpath.basename(url.split('?', 1)[0]) or 'index.html'}"
    final = f"{root.rstrip('/')}/{place}"
    part = f"{final}.part-{uuid.uuid4().hex}"
    fs.create_dir(posixpath.dirname(final), recursive=True)
    size, digest = 0, sha256()
    try:
        with fs.open_output_stream(part) as out:
            for block in blocks:
                out.write(block)
                digest.update(block)
                size += len(block)
        fs.move(part, final)
    except BaseException:
        fs.delete_file(part)  # made above, by this very call
        raise
    return f"{landing.rstrip('/')}/{place}", size, digest.hexdigest()


def _status(key: str, url: str, landing: str, blocks: Callable[[], Iterable[bytes]]) -> dict:
    try:
        path, size, digest = _land(landing, url, blocks())
        return {"key": key, "url": url, "path": path, "n_bytes": size, "sha256": digest}
    except urllib.error.HTTPError as failure:
        return {"key": key, "url": url, "error": str(failure.code)}
    except Exception as failure:  # one bad address must not stop the others
        return {"key": key, "url": url, "error": f"{type(failure).__name__}: {failure}"}


def fetch_urls(requests: DataFrame, landing: str, concurrency: int = 27, timeout: float = 300.0) -> DataFrame:
    """Download every (key, url) from the network; ``concurrency`` caps how many at once."""

    def blocks(url: str) -> Iterator[bytes]:
        with urllib.request.urlopen(url, timeout=timeout) as answer:
            while block := answer.read(CHUNK):
                yield block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, url in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_pylist([_status(key, url, landing, lambda: blocks(url))], FETCHED)

    spread = requests.select("key", "url").repartition(max(int(concurrency), 1), "key", "url")
    # Kept, as asking again would download again.
    return spread.mapInArrow(run, from_arrow_schema(FETCHED)).checkpoint()


def answers(site: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Per address, the row of ``site`` that a server answers with at a time (default: the last).

    ``site`` has url, served_from, file_id, status and body. Equal times go to the greater id.
    Bodies are left out.
    """
    rows = site if at is None else site.where(F.col("served_from") <= F.lit(at))
    order = F.struct("served_from", "file_id")
    return rows.groupBy("url").agg(F.max(order).alias("last"), F.max_by("status", order).alias("status")).select(
        "url", "last.file_id", "last.served_from", "status"
    )


def recorded_answers(site: DataFrame, at: dt.datetime | None = None) -> Fetch:
    """A ``Fetch`` that answers from a table of recorded answers, as of a time.

    Any status but 200 is an error, as text; an address without an answer is 'no_answer'.
    """

    def fetch(requests: DataFrame, landing: str) -> DataFrame:
        asked = requests.select("key", "url").join(answers(site, at), "url", "left")
        bodies = site.where("status = 200").select("file_id", "body")
        answered = asked.join(bodies, "file_id", "left").select("key", "url", "status", "body")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, url, status, body in zip(*batch.columns):
                    key, url, status = key.as_py(), url.as_py(), status.as_py()
                    if status == 200:
                        found = _status(key, url, landing, lambda: [body.as_py()])
                    else:
                        found = {"key": key, "url": url, "error": NO_ANSWER if status is None else str(status)}
                    yield pa.RecordBatch.from_pylist([found], FETCHED)

        return answered.mapInArrow(run, from_arrow_schema(FETCHED)).checkpoint()

    return fetch
