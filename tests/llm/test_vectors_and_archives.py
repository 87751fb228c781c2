"""Near-duplicate embeddings and archive conversion on rows built for the test."""

import base64
import hashlib

import numpy as np

from themeweave.llm import near_vectors, web_archive


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(20, 16))
    vectors = [(centres[i % 20] + draw.normal(size=16) * 0.12).astype(np.float32).tolist() for i in range(400)]
    vectors += [vectors[0]] * 5 + [[0.0] * 16, None, [], [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    found = {r["vec_id"]: r for r in near_vectors.link_near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")).collect()}
    unit = np.array(vectors[:405]) / np.linalg.norm(vectors[:405], axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    root = np.arange(405)
    for _ in range(10):
        root = np.array([root[linked[i]].min() for i in range(405)])
    assert [found[i]["n_links"] for i in range(405)] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(405)] == root.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(405, len(vectors)))


def test_every_link_of_a_large_dense_group_is_counted(spark):
    draw = np.random.default_rng(6)
    count = 20000
    vectors = np.ones(8) + draw.normal(size=(count, 8)) * 0.05
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    found = near_vectors.link_near_vectors(table)
    assert found.groupBy("n_links", "component_id").count().collect() == [(count - 1, 0, count)]


def test_sorted_passes_meet_lone_pairs_and_dense_runs(spark):
    draw = np.random.default_rng(8)
    lone = draw.normal(size=(2000, 32))
    near = lone[:1000] + draw.normal(size=(1000, 32)) * 0.4
    dense = draw.normal(size=32) + draw.normal(size=(600, 32)) * 0.2
    vectors = np.concatenate([lone, near, dense])
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    found = {r["vec_id"]: r for r in near_vectors.link_near_vectors(table, window_rows=64).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    links = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert near_vectors.plan_passes(len(vectors), 0.9, 64)[1] > 1
    assert (links <= expected).all()
    assert links[:3000].sum() >= 0.99 * expected[:3000].sum() > 1000
    assert links[3000:].sum() >= 0.999 * expected[3000:].sum()
    assert {found[i]["component_id"] for i in range(3000, 3600)} == {3000}


def test_passes_grow_slower_than_the_table():
    cost = [near_vectors.plan_passes(count, 0.9)[1] for count in (10**6, 10**8)]
    assert cost[1] < 4 * cost[0]


def archive(version, bodies):
    """An ARC file made up for the test."""
    about = f"{version} 0 test\nURL ...\n\n".encode()
    out = b"filedesc://x.arc 0.0.0.0 20260101000000 text/plain %d\n" % len(about) + about
    more = b"" if version == 1 else b" 200 - - 0 x.arc"
    for number, body in bodies:
        block = b"HTTP/1.1 200 OK\r\nX-Record-Number: %d\r\n\r\n" % number + body
        out += b"\nhttp://a.example/odd url 192.0.2.1 20260102030405 text/html%s %d\n" % (more, len(block)) + block
    return out


def test_archives_round_trip(spark, tmp_path):
    bodies = {1: b"<p>one</p>", 2: b"", 3: b"WARC/1.1\r\n\r\nnot a record\n\n", 4: b"<p>one</p>", 5: b"", 6: b"\xff\x00latin"}
    files = [(bytearray(archive(1, [(k, bodies[k]) for k in (4, 2, 6)])),), (bytearray(archive(2, [(k, bodies[k]) for k in (1, 3, 5)])),), (bytearray(b""),)]
    records = web_archive.mark_revisits(web_archive.convert_arc(spark.createDataFrame(files, "content binary")))
    web_archive.write_warc(records, str(tmp_path / "warc"))
    found = {r["record_no"]: r for r in web_archive.read_warc(spark, str(tmp_path / "warc")).collect()}
    for number, body in bodies.items():
        first = min(k for k, b in bodies.items() if b == body)
        row = found[number]
        assert row["payload_bytes"] == len(body) and row["captured_at"] == "2026-01-02T03:04:05Z"
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first == number else ("revisit", first))
        assert row["payload"] == (body if first == number else None)
