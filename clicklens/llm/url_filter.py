"""Allow and block rules for URLs, and a list of blocked URLs behind a Bloom filter.

Everything here is a DataFrame expression or join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 8
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"


def _part(url: Column, number: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, number), F.lit(""))


def url_host(url: Column) -> Column:
    """Host of a URL in lower case (A-Z); empty without ``://``."""
    return F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    return _part(url, 2)


def canonical_url(url: Column) -> Column:
    """One spelling for URLs of the same page: no scheme, ``www.``, default port, fragment,
    closing slash or ``utm_`` parameters."""
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    query = F.regexp_replace(_part(url, 3), r"(?<=[?&])utm_[^&]*(&|$)", "")
    return F.concat(host, F.regexp_replace(url_path(url), "/+$", ""),
                    F.regexp_replace(query, r"[?&]+$", ""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest ``host/path`` of the rules that covers a URL: its host or a subdomain of
    it, and a path that starts with the rule's. Null if none does."""
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")

    names = sorted((rule for _, rule in rules), key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in names), F.lit(None).cast("string"))


def _lanes(url: Column) -> list[Column]:
    """One bit in each of the eight 64-bit lanes of a block."""
    code = F.xxhash64(url, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(code, 6 * lane).bitwiseAND(F.lit(63)).cast("int"))
            for lane in range(LANES)]


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url, F.lit("block")), F.lit(blocks))


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """A blocked Bloom filter of the column ``url``: a row per used block of 512 bits."""
    return (listed.select(_block(F.col("url"), blocks).alias("block"),
                          *(bit.alias(f"lane{k}") for k, bit in enumerate(_lanes(F.col("url")))))
            .groupBy("block").agg(*(F.bit_or(f"lane{k}").alias(f"lane{k}") for k in range(LANES))))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]],
                key: str = "page_id", url: str = "url", most_blocks: int = 1 << 17) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page's URL.

    The longest of the ``rules``, pairs of a verdict and a ``host/path``, decides. Where none
    fits, a URL is blocked if the column ``url`` of ``listed`` has it in any spelling. A Bloom
    filter of the list with 16 bits per entry rules out nearly all others; it has at most
    ``most_blocks`` blocks of 64 bytes, so that it can be sent to every task. Only what passes
    it meets the list in a join, which removes its false positives. A longer list lets more
    URLs through to the join and changes no verdict.

    A null URL and one without ``://`` have an empty host and path and are allowed unless
    the list has the same. Repeated rows come back as often as given; an empty table gives
    no rows and an empty list blocks nothing.
    """
    listed = listed.select(canonical_url(F.col("url")).alias("url")).where("url <> ''").distinct()
    blocks = max(1, min(most_blocks, listed.count() * 16 // (64 * LANES) + 1))
    link = F.col(url)
    host, path = url_host(link), url_path(link)
    judged = (pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"),
                           canonical_url(link).alias("url"))
              .withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
              .withColumn("block", _block(F.col("url"), blocks)))
    bits = reduce(Column.__and__, (F.col(f"lane{k}").bitwiseAND(bit) == bit
                                   for k, bit in enumerate(_lanes(F.col("url")))))
    judged = (judged.join(F.broadcast(bloom_filter(listed, blocks)), "block", "left")
              .withColumn("possible", F.col("rule").isNull() & F.coalesce(bits, F.lit(False))))
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for verdict, rule in rules),
                         F.lit("allow"))
    columns = [F.col("key").alias(key), "host", "path", "rule"]
    sure = judged.where(~F.col("possible")).select(
        *columns, by_rule.alias("verdict"))
    checked = judged.where("possible").join(listed.withColumn("listed", F.lit(True)), "url", "left")
    return sure.unionByName(checked.select(
        *columns, F.when(F.col("listed"), "block").otherwise("allow").alias("verdict")))
