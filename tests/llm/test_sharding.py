"""Shard capacities found over ranges of hashes, against a search over all atoms."""

import random
from collections import Counter

from fibrelake.llm import sharding


def test_capacity_is_minimal_over_single_texts(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FIRST_RANGE_BITS", 3)
    draw = random.Random(8)
    for shards, copies in ((2, 1), (5, 1), (8, 60)):
        texts = [f"{i} " + "x" * draw.choice([0, 5, 40, 300]) for i in range(300)] + ["copied text"] * copies
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(2)
        hashes = docs.selectExpr("xxhash64(text) AS hash", "octet_length(text) + 1 AS size").collect()
        atoms = Counter()
        for r in hashes:
            atoms[r.hash] += r["size"]
        least = sharding.least_capacity([atoms[h] for h in sorted(atoms)], shards)
        load = Counter()
        for r in sharding.assign_shards(docs, shards).collect():
            load[r.shard] += r["size"]
        assert max(load.values()) == least and sum(load.values()) == sum(atoms.values())


def test_splitting_ranges_narrows_the_cuts_down():
    draw = random.Random(9)
    for _ in range(200):
        sizes = [draw.choice([1, 2, 9, 40]) for _ in range(draw.randint(1, 60))]
        shards, width = draw.randint(1, 6), 16

        def ranges(start, end, width):
            parts = [(i, sizes[i : min(i + width, end)]) for i in range(start, end, width)]
            return [sharding.HashRange(i, sum(part), len(part) == 1) for i, part in parts]

        found = ranges(0, len(sizes), width)
        while wide := sharding.ranges_with_cuts(found, shards):
            ends = [r.start for r in found[1:]] + [len(sizes)]
            assert all(ends[i] - found[i].start <= width for i in wide)  # never one left out before
            width //= 2
            found = [x for i, r in enumerate(found) for x in (ranges(r.start, ends[i], width) if i in wide else [r])]
        assert sharding.least_capacity([r.size for r in found], shards) == sharding.least_capacity(sizes, shards)
