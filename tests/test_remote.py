"""Remote reads and request plans, with a connection and archive files made up for the test."""

import random

import pytest

from crawlframe.operators import remote

FILES = {f"/base/f%20{i}": bytes(random.Random(i).randbytes(40_000)) for i in range(3)}


def connections(replies=(), log=None):
    """Connections that give ``replies`` first and then serve byte ranges of the files."""
    files, replies, log = FILES, list(replies), [] if log is None else log

    class Reply:
        def __init__(self, status, data, span=None):
            self.status, self.data, self.span, self.at = status, data, span, 0

        def getheader(self, name):
            return self.span

        def read(self, size):
            self.at += size
            log.append(("read", self.status))
            return self.data[self.at - size:self.at]

    class Connection:
        def __init__(self, *_):
            log.append("open")

        def request(self, method, path, headers):
            first, last = map(int, headers["Range"][6:].split("-"))
            data = files.get(path, b"")[first:last + 1]
            self.reply = Reply(206, data, f"bytes {first}-{last}/*") if data else Reply(416, b"")

        def getresponse(self):
            if replies:
                reply = replies.pop(0)
                if isinstance(reply, Exception):
                    raise reply
                return Reply(*reply)
            return self.reply

        def close(self):
            log.append("close")

    return Connection


def read(*replies, ask=("f 1", 5, 9)):
    log = []
    archive = remote.Archive("https://host/base", connections(replies, log), tries=3, wait=0)
    return archive.read(*ask), log


def test_replies_are_judged_before_they_are_read():
    assert read()[0] == (FILES["/base/f%201"][5:10], None)
    assert read(ask=("f 1", 39_990, 50_000))[0][0] == FILES["/base/f%201"][39_990:]
    (data, error), log = read((200, b"a whole file"))
    assert data is None and "ignored" in error and log == ["open", "close"]
    (data, error), log = read((206, b"other", "bytes 0-4/*"))
    assert data is None and "another range" in error and ("read", 206) not in log
    assert read(ask=("gone", 0, 4))[0] == (None, "status 416")


def test_temporary_failures_are_tried_again_a_few_times():
    assert read((503, b""), ConnectionResetError())[0][1] is None
    (data, error), log = read(*[(503, b"")] * 9)
    assert data is None and "3 times" in error and log.count("open") == 3


def test_the_scheme_of_the_address_counts():
    assert type(remote.connect("https://a.org/x")).__name__ == "HTTPSConnection"
    assert type(remote.connect("http://a.org/x")).__name__ == "HTTPConnection"


@pytest.fixture(scope="module")
def pointers(spark):
    rng = random.Random(2)
    rows = [(f"f {rng.randrange(4)}", rng.randrange(0, 41_000), rng.choice([1, 50, 900, 7000])) for _ in range(400)]
    rows += rows[:30] + [("f 1", None, 5), (None, 1, 5), ("f 1", 4, 0), ("f 1", -4, 9)]
    return spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], "url string, warc_filename string, offset long, length long")


def test_plans_merge_neighbours_and_share_the_bytes(pointers):
    gap, span, tasks = 100, 9000, 7
    found = remote.plan_requests(pointers, gap, span, tasks).collect()
    want, last = {}, None
    for name, first, length in sorted({tuple(r)[1:] for r in pointers.where("offset >= 0 AND length > 0 AND warc_filename IS NOT NULL").collect()}):
        end = first + length
        if last and last[0] == name and first - last[2] <= gap and max(end, last[2]) - last[1] <= span:
            last[2] = max(end, last[2])
        else:
            last = [name, first, end]
        want[name, first, length] = last
    assert {tuple(r[:3]): (r.first_byte, r.last_byte + 1) for r in found} == {k: (v[1], v[2]) for k, v in want.items()}
    requests = {(r.warc_filename, r.first_byte, r.last_byte): r.task for r in found}
    sizes = [sum(k[2] - k[1] + 1 for k, t in requests.items() if t == task) for task in range(tasks)]
    assert set(requests.values()) <= set(range(tasks))
    assert max(abs(s - sum(sizes) / tasks) for s in sizes) <= max(k[2] - k[1] + 1 for k in requests)


def test_a_planned_fetch_gives_the_bytes_of_single_requests(pointers):
    key = ["warc_filename", "offset", "length"]
    alone = remote.fetch(pointers, "https://host/base", connections(), wait=0)
    assert alone.count() == pointers.count()
    plan = remote.plan_requests(pointers, 100, 9000, 7)
    planned = remote.fetch(pointers.join(plan, key), "https://host/base", connections(), wait=0)
    single = {r.url: r.record for r in alone.collect()}
    assert all(single[r.url] == r.record for r in planned.collect())
    for r in alone.collect():
        whole = FILES.get(f"/base/{(r.warc_filename or '').replace(' ', '%20')}", b"")
        want = whole[r.offset:r.offset + r.length] if None not in (r.offset, r.warc_filename) and r.offset >= 0 and r.length else b""
        assert (r.record or b"") == want and (r.failure is None) == bool(want)
