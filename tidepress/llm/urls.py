"""Apply allowlists and blocklists of hosts and path prefixes to URLs without a join."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepress.llm.batches import lengths_to_offsets
from tidepress.llm.cascade import build_cascade, is_listed
from tidepress.llm.frames import ascii_lower, fingerprint, let, pack_row, unpack_row
from tidepress.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to `?` or `#`; empty if none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default=ALLOW, url="url"
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` (`default` if none matches).

    A rule `(verdict, host, path)` matches its host and all subdomains when its path is a prefix of
    the URL's path. Precedence goes to the longest rule, then the longer host, then `block`. A null
    path is treated as empty, and rules without a host or verdict are ignored.

    Each combination of a URL's domain suffixes and path prefixes is a lookup key. One Bloom filter
    cascade, exact for the keys of these pages, identifies rules; a second identifies block rules.

    URLs that are null or lack `://` get an empty host and path and match no rule. All rows are
    kept, and existing columns with the four output names are replaced.
    """
    rules = materialize(
        rules.filter(
            F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
        ).select(
            "verdict",
            ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
    )
    # Keys can't match if they have more host labels than any rule or a path length no rule has.
    max_labels, path_lengths = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    keyed = pack_row(
        pages, host=url_host(F.col(url)), path=url_path(F.col(url))
    ).withColumn(
        "keys",
        _keys(F.col("host"), F.col("path"), max_labels or 1, path_lengths or [0]),
    )
    hashes = F.transform("keys", _hash_key)

    def hash_rules(rules_df: DataFrame) -> DataFrame:
        return rules_df.select(_hash_key(F.concat("host", "path")).alias("key")).select(
            "key.*"
        )

    cascades = pages.sparkSession.sparkContext.broadcast(
        (
            build_cascade(hash_rules(rules), keyed.select(F.inline(hashes))),
            build_cascade(
                hash_rules(rules.filter(F.col("verdict") == BLOCK)), hash_rules(rules)
            ),
        )
    )

    @F.arrow_udf("array<boolean>")
    def check_blocked(keys: pa.Array) -> pa.Array:
        """Return whether each key matches a block rule, or null if it matches no rule."""
        hash_parts = [part.to_numpy() for part in keys.flatten().flatten()]
        is_rule, is_blocked = (
            is_listed(cascade, *hash_parts) for cascade in cascades.value
        )
        offsets = lengths_to_offsets(pc.list_value_length(keys).to_numpy()).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, pa.array(is_blocked, mask=~is_rule))

    candidates = F.arrays_zip("keys", "blocks")
    evaluated = keyed.withColumn(
        "blocks", check_blocked.asNondeterministic()(hashes)
    ).withColumn(
        "winner", F.get(F.filter(candidates, lambda key: key["blocks"].isNotNull()), 0)
    )
    is_blocked = F.col("winner.blocks")
    return unpack_row(
        evaluated,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("winner.keys"),
        verdict=F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default),
    )


def _keys(
    host: Column, path: Column, max_labels: int, path_lengths: list[int]
) -> Column:
    """Return a URL's candidate rule keys in precedence order."""

    def append_paths(domain: Column) -> Column:
        def build_key(length: Column) -> Column:
            rule = F.concat(domain, F.left(path, length))
            return F.struct(F.length(rule), F.length(domain), rule.alias("rule"))

        return F.transform(
            F.filter(F.lit(path_lengths), lambda n: n <= F.length(path)), build_key
        )

    def get_domain_suffixes(labels: Column) -> Column:
        counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
        return F.transform(counts, lambda n: F.array_join(F.slice(labels, -n, n), "."))

    keys = F.flatten(
        F.transform(let(F.split(host, r"\."), get_domain_suffixes), append_paths)
    )
    return F.sort_array(keys, asc=False)["rule"]


def _hash_key(key: Column) -> Column:
    high, low = fingerprint(key)
    return F.struct(high.alias("high"), low.alias("low"))
