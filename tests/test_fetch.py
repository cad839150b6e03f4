"""Landing files from the network and from recorded answers."""

from __future__ import annotations

import datetime as dt
import os
from hashlib import sha256

from lodestone.sources.fetch import answers, fetch_urls, recorded_answers

SITE = "file_id long, url string, served_from timestamp, status int, body binary"


def _landed(folder) -> list[str]:
    return sorted(name for _, _, names in os.walk(folder) for name in names if not name.startswith("."))


def test_downloads_land_whole_and_failures_leave_nothing(spark, tmp_path):
    # file:// addresses stand in for a server.
    remote, landing = tmp_path / "remote", tmp_path / "landing"
    remote.mkdir()
    for name, data in (("AC.zip", b"a" * 3_000_000), ("MG.zip", b"")):
        (remote / name).write_bytes(data)
    requests = [(k, f"file://{remote}/{k}.zip") for k in ("AC", "MG", "SP")]
    found = {r.key: r for r in fetch_urls(spark.createDataFrame(requests, "key string, url string"), f"file://{landing}", 2).collect()}
    assert (found["AC"].n_bytes, found["AC"].sha256) == (3_000_000, sha256(b"a" * 3_000_000).hexdigest())
    assert found["AC"].path.startswith(f"file://{landing}/") and found["AC"].error is None
    assert found["MG"].n_bytes == 0 and found["MG"].error is None
    assert found["SP"].path is None and found["SP"].n_bytes is None and found["SP"].error
    assert _landed(landing) == ["AC.zip", "MG.zip"]


def test_recorded_answers_as_of_a_time(spark, tmp_path):
    day = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    rows = [
        (1, "s/AC.zip", day[0], 200, b"old"),
        (5, "s/AC.zip", day[1], 200, b"tie, smaller id"),
        (7, "s/AC.zip", day[1], 200, b"new"),
        (2, "s/AC.zip", day[3], 404, b"gone"),
        (3, "t/AC.zip", day[0], 200, b"<html>another directory</html>"),
        (4, "s/MG.zip", day[2], 503, b""),
    ]
    site = spark.createDataFrame(rows, SITE)
    requests = spark.createDataFrame([("AC", "s/AC.zip"), ("AC", "t/AC.zip"), ("MG", "s/MG.zip"), ("SP", "s/SP.zip")], "key string, url string")
    found = {r.url: r for r in recorded_answers(site, day[2])(requests, str(tmp_path)).collect()}
    assert {u: r.error for u, r in found.items()} == {
        "s/AC.zip": None, "t/AC.zip": None, "s/MG.zip": "503", "s/SP.zip": "no_answer"}
    with open(found["s/AC.zip"].path, "rb") as landed:
        assert landed.read() == b"new"
    assert found["s/AC.zip"].path != found["t/AC.zip"].path
    assert _landed(tmp_path) == ["AC.zip", "AC.zip"]
    assert {r.url: r.status for r in answers(site).collect()} == {"s/AC.zip": 404, "t/AC.zip": 200, "s/MG.zip": 503}
