"""Web addresses judged by rules, and by the reputation of their host where no rule fits.

Every host has a share of bad pages.  Few labelled pages say little about it, so
the share is shrunk step by step: all pages give the prior of each public suffix,
the suffix that of its registered domains, the domain that of its hosts.  Each
prior is a beta distribution around the parent's share, as strong as the children
of that level agree with their parents (a moment estimate over all of them).  A
host is blocked when even the lower bound of its posterior share is too high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vorona.llm.common import written

#: A host is blocked when its share of bad pages is above this at the lower bound,
#: which lies BOUND_DEVIATIONS standard deviations below the posterior mean.
MAX_BAD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645
#: Weight of a prior, in pages: the least, the most, and the one where a level has too few children to tell.
WEIGHTS = (1.0, 1e6, 10.0)
#: Second-level labels under which registries of countries sell names, as in ``example.co.uk``.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
#: Parts into which the rows of one host or domain are spread in joins.
SALTS = 16


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_domain(hosts: DataFrame) -> DataFrame:
    """``hosts`` with the ``suffix`` under which names are registered and the registered ``domain``.

    A numeric address or a single label has an empty suffix and is its own domain.
    """
    bare = F.regexp_replace("host", r"\.?(:[0-9]*)?$", "")
    suffix = F.regexp_extract("bare", rf"[^.]\.((?:(?:{'|'.join(SECOND_LEVEL)})\.)?[a-z][a-z]|[^.]*[^.0-9][^.]*)$", 1)
    label = F.substring_index(F.expr("left(bare, length(bare) - length(suffix) - 1)"), ".", -1)
    return (hosts.withColumn("bare", bare).withColumn("suffix", suffix)
            .withColumn("domain", F.when(F.col("suffix") == "", F.col("bare")).otherwise(F.concat(label, F.lit("."), "suffix"))).drop("bare"))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the (address, verdict) rules that fits, as a struct; null where none does.

    The address ``example.com/news`` fits that host and its subdomains where the path
    starts with ``/news``.  Rules become one expression: keep them to some hundreds,
    and give long lists of hosts as outcomes instead.
    """
    if any(verdict not in ("allow", "block") for _, verdict in rules):
        raise ValueError("a rule allows or blocks")
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for address, verdict in sorted(rules, key=lambda rule: len(rule[0])):
        name, slash, rest = address.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(address).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _with_parent(rows: DataFrame, parents: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Join each row to the one row of its parent; a parent with very many rows is spread over several tasks."""
    copies = parents.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int")).join(copies, [key, "salt"], "left").drop("salt")


def _prior_weight(children: DataFrame) -> float:
    """Pages that a parent's share is worth, from how far its children's shares lie from it.

    ``children`` has n, bad, ``parent``, ``parent_n`` and ``parent_bad``.  Under a beta
    prior the shares scatter more than binomial draws would; the surplus gives its weight.
    """
    share, free = F.try_divide("parent_bad", "parent_n"), F.col("k") - 1
    per_parent = (children.where("n > 0").groupBy("parent", "parent_n", "parent_bad")
                  .agg(F.sum(F.col("n") * (F.col("bad") / F.col("n") - share) ** 2).alias("scatter"),
                       F.count("*").alias("k"), F.sum(F.col("n").cast("double") ** 2).alias("squares")))
    scatter, binomial, room = per_parent.agg(
        F.sum("scatter"), F.sum(share * (1 - share) * free),
        F.sum(share * (1 - share) * (F.col("parent_n") - F.try_divide("squares", "parent_n") - free))).first()
    least, most, unknown = WEIGHTS
    if not room or room <= 0:
        return unknown
    alike = (scatter - binomial) / room     # correlation between pages of one child
    return most if alike <= 0 else min(max(1 / alike - 1, least), most)


def host_reputations(hosts: DataFrame) -> DataFrame:
    """Posterior share of bad pages per host: ``host``, ``bad_share`` and its lower bound ``at_least_bad``.

    ``hosts`` has one row per host with ``n`` labelled pages, ``bad`` of them bad;
    hosts with n = 0 get what their domain, suffix or all pages say.  Counts are
    summed per domain and suffix before they are joined back, so no task ever holds
    all hosts of a domain.  An empty table gives an empty result.
    """
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    hosts = with_domain(hosts)
    domains = hosts.groupBy("suffix", "domain").agg(*counts)
    suffixes = domains.groupBy("suffix").agg(*counts)
    n, bad = (total or 0 for total in suffixes.agg(F.sum("n"), F.sum("bad")).first())

    # the share of all pages, pulled towards one half by two pages more
    level = suffixes.withColumns({"parent": F.lit(""), "parent_n": F.lit(n), "parent_bad": F.lit(bad), "prior": F.lit((bad + 1) / (n + 2))})
    for name, children, child in (("suffix", domains, "domain"), ("domain", hosts, "host")):
        weight = _prior_weight(level)
        shrunk = (F.col("bad") + weight * F.col("prior")) / (F.col("n") + weight)
        parents = level.select(name, F.col("n").alias("parent_n"), F.col("bad").alias("parent_bad"), shrunk.alias("prior"))
        level = _with_parent(children, parents, name, child).withColumn("parent", F.col(name))
    weight = _prior_weight(level)
    total, bad_pages = F.col("n") + weight, F.col("bad") + weight * F.col("prior")
    share = bad_pages / total
    return level.select("host", share.alias("bad_share"), (share - BOUND_DEVIATIONS * F.sqrt(share * (1 - share) / (total + 1))).alias("at_least_bad"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], outcomes: DataFrame | None = None,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row of ``pages``: page_id, host, path, rule, verdict (``allow`` or ``block``) and at_least_bad.

    The longest fitting rule decides (``rule`` names it); where none fits, the host's
    reputation does.  ``outcomes`` (url, bad) are the labelled pages that it is learnt
    from.  By default these are the judged pages themselves: a page that a rule blocks
    counts as bad, any other as good, so that a host with most of its pages blocked
    loses the rest too.

    A null url or one without ``://`` has an empty host and path.  Null and repeated
    ids keep their rows, outcomes with a null url or label count for nothing, an empty
    table gives an empty result and other columns are ignored.
    """
    rows = pages.select(pages[id_col].alias("page_id"), pages[url_col].cast("string").alias("url"))
    rows = rows.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    if outcomes is None:
        hosts = rows.groupBy("host").agg(F.count("*").alias("n"), F.count_if(F.col("found.verdict") == "block").alias("bad"))
    else:
        labelled = outcomes.where("url IS NOT NULL AND bad IS NOT NULL").select(host_of(F.col("url")).alias("host"), F.col("bad").cast("int").alias("bad"))
        seen = rows.select("host", F.lit(0).alias("n"), F.lit(0).alias("bad"))
        hosts = seen.unionAll(labelled.select("host", F.lit(1), "bad")).groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    judged = _with_parent(rows.withColumn("row", F.xxhash64("page_id", "path")), host_reputations(written(hosts, "hosts")), "host", "row")
    verdict = F.coalesce("found.verdict", F.when(F.col("at_least_bad") > MAX_BAD_SHARE, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "at_least_bad")
