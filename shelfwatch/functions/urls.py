"""URL resolution (RFC 3986, section 5) and normalization as staged projections.

Spark has no URL resolver and ``parse_url`` rejects ordinary dirty links, so a
reference is split with the regular expression of RFC 3986 appendix B, merged
with its base, and dot segments are removed with a fold over the path segments.
Each step is its own projection that refers to the previous step's columns by
name; written as one nested expression the tree would grow with every reuse of
a part.  All steps are built-in expressions and stay in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import clean_text

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
_AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"
_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)"
_QUERY = r"^[^?#]*\?([^#]*)"
_FRAGMENT = r"^[^#]*#(.*)$"


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 5.2.4: drop '.' segments and let '..' remove the segment before it."""
    segments = F.split(path, "/", -1)

    def step(acc: Column, seg: Column) -> Column:
        can_pop = (F.size(acc) > 1) | ((F.size(acc) == 1) & (F.element_at(acc, 1) != ""))
        popped = F.when(can_pop, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc)
        return F.when(seg == "..", popped).when(seg == ".", acc).otherwise(F.concat(acc, F.array(seg)))

    kept = F.aggregate(segments, F.array().cast("array<string>"), step)
    last = F.element_at(segments, -1)
    kept = F.when(last.isin(".", ".."), F.concat(kept, F.array(F.lit("")))).otherwise(kept)
    joined = F.array_join(kept, "/")
    return F.when(path.startswith("/") & ~joined.startswith("/"), F.concat(F.lit("/"), joined)).otherwise(joined)


def _parts(u: Column) -> dict[str, Column]:
    return {
        "has_scheme": u.rlike(_SCHEME),
        "scheme": F.regexp_extract(u, _SCHEME, 1),
        "has_auth": u.rlike(_AUTHORITY),
        "auth": F.regexp_extract(u, _AUTHORITY, 1),
        "path": F.regexp_extract(u, _PATH, 1),
        "query": F.regexp_extract(u, _QUERY, 1),
        "has_frag": u.contains("#"),
        "frag": F.regexp_extract(u, _FRAGMENT, 1),
    }


def _struct(fields: dict[str, Column]) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _resolved_parts(df: DataFrame, ref: Column, base: Column | None, tag: str) -> DataFrame:
    """Add ``tag``: a struct with the reference (``ref``) and the target URL's parts.

    Every stage replaces the one struct column, so the plan gains one column per
    stage however many parts there are.
    """
    base = base if base is not None else F.lit(None).cast("string")
    df = df.withColumn(tag, F.struct(ref.alias("ref"), base.alias("base")))
    s = F.col(tag)
    r_parts = {f"r_{k}": v for k, v in _parts(s["ref"]).items()}
    b_parts = {f"b_{k}": v for k, v in _parts(s["base"]).items()}
    df = df.withColumn(tag, _struct({"ref": s["ref"], "base": s["base"], **r_parts, **b_parts}))
    s = F.col(tag)
    no_base = s["base"].isNull() | (s["base"] == "")
    absolute = s["r_has_scheme"] | s["r_has_auth"]
    keeps_base_path = ~absolute & (s["r_path"] == "")
    merged = F.when(s["b_has_auth"] & (s["b_path"] == ""), F.concat(F.lit("/"), s["r_path"])).otherwise(
        F.concat(F.regexp_replace(s["b_path"], "[^/]*$", ""), s["r_path"])
    )
    raw_path = (
        F.when(no_base, s["r_path"])
        .when(absolute, s["r_path"])
        .when(keeps_base_path, s["b_path"])
        .when(s["r_path"].startswith("/"), s["r_path"])
        .otherwise(merged)
    )
    df = df.withColumn(
        tag,
        _struct(
            {
                "ref": s["ref"],
                "raw_path": raw_path,
                "clean_dots": ~no_base & ~keeps_base_path,
                "scheme": F.when(no_base | s["r_has_scheme"], s["r_scheme"]).otherwise(s["b_scheme"]),
                "has_auth": F.when(no_base | absolute, s["r_has_auth"]).otherwise(s["b_has_auth"]),
                "auth": F.when(no_base | absolute, s["r_auth"]).otherwise(s["b_auth"]),
                "query": F.when(~no_base & keeps_base_path & (s["r_query"] == ""), s["b_query"]).otherwise(s["r_query"]),
                "has_frag": s["r_has_frag"],
                "frag": s["r_frag"],
            }
        ),
    )
    s = F.col(tag)
    path = F.when(s["clean_dots"], remove_dot_segments(s["raw_path"])).otherwise(s["raw_path"])
    return df.withColumn(
        tag,
        _struct(
            {
                "ref": s["ref"],
                "scheme": s["scheme"],
                "has_auth": s["has_auth"],
                "auth": s["auth"],
                "path": path,
                "query": s["query"],
                "has_frag": s["has_frag"],
                "frag": s["frag"],
            }
        ),
    )


def _assemble(scheme: Column, has_auth: Column, auth: Column, path: Column, query: Column) -> Column:
    path = F.when(has_auth & (auth != "") & (path != "") & ~path.startswith("/"), F.concat(F.lit("/"), path)).otherwise(path)
    return F.concat(
        F.when(scheme != "", F.concat(scheme, F.lit(":"))).otherwise(F.lit("")),
        F.when(has_auth, F.concat(F.lit("//"), auth)).otherwise(F.lit("")),
        path,
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")),
    )


def with_resolved_url(df: DataFrame, out: str, ref: Column | str, base: Column | str | None) -> DataFrame:
    """Add ``out``: ``ref`` resolved against ``base`` by RFC 3986, otherwise unchanged (fragment kept).

    A null or empty base leaves the reference as it is.
    """
    ref = F.col(ref) if isinstance(ref, str) else ref
    base = F.col(base) if isinstance(base, str) else base
    tag = f"_{out}_url"
    df = _resolved_parts(df, ref, base, tag)
    t = F.col(tag)
    resolved = F.concat(
        _assemble(t["scheme"], t["has_auth"], t["auth"], t["path"], t["query"]),
        F.when(t["has_frag"], F.concat(F.lit("#"), t["frag"])).otherwise(F.lit("")),
    )
    return df.withColumn(out, F.when(t["ref"].isNotNull(), resolved)).drop(tag)


def with_normalized_url(df: DataFrame, out: str, value: Column | str, base: Column | str | None = None) -> DataFrame:
    """Add ``out``: the cleaned URL resolved against ``base``, scheme and authority lower-cased,
    slash runs in the path collapsed, query kept, fragment dropped.  Null text gives null;
    with a null base a relative URL stays relative.
    """
    value = F.col(value) if isinstance(value, str) else value
    base = F.col(base) if isinstance(base, str) else base
    tag = f"_{out}_url"
    df = _resolved_parts(df, clean_text(value), clean_text(base) if base is not None else None, tag)
    t = F.col(tag)
    normalized = _assemble(
        F.lower(t["scheme"]),
        t["has_auth"],
        F.lower(t["auth"]),
        F.regexp_replace(t["path"], "/{2,}", "/"),
        t["query"],
    )
    return df.withColumn(out, F.when(t["ref"].isNotNull(), normalized)).drop(tag)
