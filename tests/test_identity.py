"""Courier identity clusters against a plain union-find over the same links."""

import re

from dispatchlake.operators.identity import identity_clusters


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = {}
    for driver_id, licence, phone in rows:
        if driver_id is None:
            continue
        parent.setdefault(driver_id, driver_id)
        keys = []
        if licence is not None and licence.strip(" ").lower():
            keys.append("l:" + licence.strip(" ").lower())
        digits = re.sub(r"[^0-9]", "", phone) if phone is not None else ""
        if len(digits) >= 10:
            keys.append("p:" + digits)
        for k in keys:
            if k in owners:
                union(owners[k], driver_id)
            else:
                owners[k] = driver_id
    roots = {n: find(n) for n in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {n: (r, sizes[r]) for n, r in roots.items()}


def test_clusters_match_union_find(spark, data_dir):
    feed = spark.read.parquet(str(data_dir / "odd" / "driver_feed.parquet"))
    want = union_find_clusters(
        [(r.driver_id, r.license_number, r.phone_number) for r in feed.select("driver_id", "license_number", "phone_number").collect()]
    )
    got = {r.driver_id: (r.cluster_id, r.cluster_size) for r in identity_clusters(feed).collect()}
    assert got == want


def test_chained_links(spark):
    # Made-up couriers: 3-2 share a licence, 2-1 share a phone, so 1, 2, 3 are one person.
    rows = [(3, "AB1", "11111111111"), (2, "ab1 ", "22222222222"), (1, "CD2", "22222222222"), (9, None, "123")]
    df = spark.createDataFrame(rows, "driver_id bigint, license_number string, phone_number string")
    got = {r.driver_id: (r.cluster_id, r.cluster_size) for r in identity_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 9: (9, 1)}
