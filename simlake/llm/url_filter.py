"""URL rules and exact block lists held in a cascade of Bloom filters.

A Bloom filter over the listed hosts also lets some other hosts through. The hosts of the
corpus are all known, so those false positives can be listed and put into a second filter,
the listed hosts that the second filter catches into a third, and so on until nothing is
left to correct. The answer is then exact for every host of the corpus, from a few bits
per listed host and without joining the pages to the list.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlake.io import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_FILTER_BITS = 1 << 28


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both null where none fits.

    ``rules`` maps ``host/path`` to a verdict. A rule covers its host and all subdomains
    of it, for paths that start with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _bits(key: Column, level: int, n_hashes: int, n_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * 64 + i), key), F.lit(n_bits)) for i in range(n_hashes)]


def _bloom_filter(keys: DataFrame, level: int, n_keys: int, false_rate: float) -> tuple[Column, int, int]:
    """The filter's words as a scalar column, its number of hashes and of bits."""
    n_bits = 64 * max(1, math.ceil(n_keys * -math.log(false_rate) / math.log(2) ** 2 / 64))
    n_hashes = max(1, round(-math.log2(false_rate)))
    bit = keys.select(F.explode(F.array(*_bits(F.col("key"), level, n_hashes, n_bits))).alias("bit"))
    words = bit.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits"))
    dense = [0] * (n_bits // 64)
    for r in words.collect():
        dense[r["word"]] = r["bits"]
    return keys.sparkSession.createDataFrame([(dense,)], "words array<bigint>").scalar(), n_hashes, n_bits


class BloomCascade:
    """Exact membership of the keys of ``listed`` among the keys of ``universe``.

    Both tables have one string column ``key``; nulls and repeats don't matter, and listed
    keys outside the universe are ignored. ``contains`` is a plain column expression.
    The filters take about ``8`` bits per listed key and reach every task as constants, so
    a list beyond ``MAX_FILTER_BITS`` is refused; use a left semi join for such a list.
    """

    def __init__(self, universe: DataFrame, listed: DataFrame):
        universe = universe.select("key").where("key is not null").distinct()
        known = materialize(universe.join(listed.select("key").distinct().withColumn("listed", F.lit(True)), "key", "left"))
        inside, outside = known.where("listed").select("key"), known.where("listed is null").select("key")
        self.levels: list[tuple[Column, int, int]] = []
        n_inside = inside.count()
        while n_inside:
            # The first filter is the largest and is made the sharpest; each later one only
            # has to halve what is left.
            false_rate = 0.5 if self.levels else 0.03
            if n_inside * 8 > MAX_FILTER_BITS:
                raise ValueError(f"{n_inside} listed keys are too many for filters of {MAX_FILTER_BITS} bits")
            self.levels.append(_bloom_filter(inside, len(self.levels), n_inside, false_rate))
            caught = materialize(outside.where(self._level(F.col("key"), len(self.levels) - 1)))
            inside, outside, n_inside = caught, inside, caught.count()

    def _level(self, key: Column, level: int) -> Column:
        words, n_hashes, n_bits = self.levels[level]
        hit = [F.getbit(F.get(words, F.shiftright(bit, 6).cast("int")), F.pmod(bit, F.lit(64)).cast("int")) == 1 for bit in _bits(key, level, n_hashes, n_bits)]
        return reduce(lambda a, b: a & b, hit)

    def contains(self, key: Column) -> Column:
        """True for listed keys, false for all other keys of the universe."""
        answer = F.lit(False)
        for level in reversed(range(len(self.levels))):
            answer = self._level(key, level) & ~answer
        return answer


def judge_urls(pages: DataFrame, rules: dict[str, str], listed: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to ``pages``.

    The longest fitting rule decides; where none fits, a page is blocked if its host is in
    ``listed`` (column ``key``). Null urls and urls without a host are allowed. Columns of
    the added names are replaced; an empty table gives no rows.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    host, path = url_parts(F.col(f"`{url}`"))
    parts = pages.select(*kept, host.alias("host"), path.alias("path"))
    cascade = BloomCascade(parts.select(F.col("host").alias("key")), listed)
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    own = F.when(cascade.contains(F.col("host")), "block").otherwise("allow")
    return parts.select("*", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"))
