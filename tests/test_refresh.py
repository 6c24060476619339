"""The current adverts against a plain computation, with crawls that arrive in parts and twice."""

import pytest
from tabkit.session import new_output_path
from tabkit.sources.tables import read_adverts, read_table
from tabkit.streaming import refresh


def plain_refresh(rows, since):
    """Latest crawl and status per advert; NULL sorts below everything."""
    found = {}
    for row in rows:
        if row["index"] is not None and row["dateCrawled"] is not None:
            found.setdefault(row["index"], []).append(row)

    def order(row):
        return [(row[x] is not None, row[x].encode() if isinstance(row[x], str) else row[x] or 0) for x in refresh.CRAWL_ORDER]

    def content(row):
        return [row[x] for x in refresh.CRAWL_ORDER if x not in ("dateCrawled", "lastSeen")]

    out = []
    for own in found.values():
        latest, before = max(own, key=order), max((x for x in own if x["dateCrawled"] < since), key=order, default=None)
        status = "new" if before is None else "unchanged" if content(latest) == content(before) else "changed"
        out.append((*latest, status))
    return sorted(out, key=str)


def test_each_crawl_is_kept_once(spark, root_small):
    folder = new_output_path(spark, "arrivals")
    adverts = read_adverts(spark, root_small).limit(300).checkpoint()
    adverts.write.parquet(f"{folder}/adverts")
    read_table(spark, root_small, "advert_lines").limit(0).write.parquet(f"{folder}/lines")
    refresh.refresh(spark, f"{folder}/adverts", f"{folder}/lines", f"{folder}/state")
    kept = spark.read.parquet(f"{folder}/state/stored/crawls").drop("epoch")
    assert sorted(map(tuple, kept.select(*adverts.columns).collect()), key=str) == sorted(map(tuple, adverts.collect()), key=str)
    assert kept.columns == adverts.columns
