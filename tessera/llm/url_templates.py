"""Judge page addresses by rules and, where none applies, by path templates learnt from the rules' verdicts.

The paths of a host form a tree of segments.  At each node a segment value that
few of its pages share, such as an article number, is a variable and becomes the
wildcard ``*``; values that many share are branches of their own.  Branches whose
shares of wanted pages differ by no more than chance would have it are merged
into one, so their subtrees are learnt together.  A template's purity is the
share of wanted pages among its labelled ones, smoothed towards the purity of
the template above it, the uppermost being the whole table's; a template below
one half is rejected.

The tree grows level by level for all hosts at once, from counts that Spark
sums before it shuffles them.  A node has at most ``BRANCHES`` branches besides
the wildcard whatever the size of its host, so no group grows with the table.

Defined results for odd rows: a null address, or one without ``://``, has an
empty host and path, which are a host and path like others; repeated rows are
judged each; without any labelled page nothing is rejected; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import store

ALLOW, BLOCK = "allow", "block"
#: Levels of the tree; pages that lie deeper belong to the template at the lowest one.
HEIGHT = 8
#: A segment value is a branch if at least one in so many pages of its node has it, and ``MIN_LABELLED`` labelled ones.
BRANCHES = 64
MIN_LABELLED = 5
#: Labelled pages that a template's purity takes over from the one above.
PRIOR_PAGES = 4
#: Standard errors by which the purities of two branches must differ to be kept apart.
DIFFERENCE = 3


def host_and_path(url: Column) -> tuple[Column, Column]:
    part = lambda i: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` that fits, null if none does.

    A rule is a host and the beginning of a path, as ``example.org/news/``; it
    fits the host itself and its subdomains.  The list becomes part of the query,
    so it should stay within some thousands of rules.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # the longest ends up outermost and is tried first
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _smoothed(wanted: Column, labelled: Column, prior: Column) -> Column:
    return (wanted + PRIOR_PAGES * prior) / (labelled + PRIOR_PAGES)


def _branches(open_pages: DataFrame, segment: Column) -> DataFrame:
    """``host, template, own, names``: each node's purity, and the branch name of each segment value that has one."""
    node = ["host", "template"]
    counts = (F.sum("n").alias("n"), F.sum("labelled").alias("labelled"), F.sum("wanted").alias("wanted"), F.first("purity").alias("purity"))
    values = open_pages.groupBy(*node, segment.alias("segment")).agg(
        F.count("*").alias("n"), F.count("is_wanted").alias("labelled"),
        F.coalesce(F.sum(F.col("is_wanted").cast("int")), F.lit(0)).alias("wanted"), F.first("purity").alias("purity"),
    )
    nodes = values.groupBy(*node).agg(*counts).select(
        *node, F.col("n").alias("total"), _smoothed(F.col("wanted"), F.col("labelled"), F.col("purity")).alias("own")
    )
    frequent = values.where(F.col("segment").isNotNull() & (F.col("labelled") >= MIN_LABELLED)).join(nodes, node).where(
        F.col("n") * BRANCHES >= F.col("total")
    )
    # In order of purity, a branch joins the one before unless a two-sample test tells them apart.
    order = Window.partitionBy(*node).orderBy(F.col("wanted") / F.col("labelled"), "segment")
    before = lambda c: F.lag(c).over(order)
    pooled = (F.col("wanted") + before("wanted") + 1) / (F.col("labelled") + before("labelled") + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / before("labelled")))
    differs = F.col("wanted") / F.col("labelled") - before("wanted") / before("labelled") > DIFFERENCE * error
    merged = frequent.withColumn("differs", F.coalesce(differs, F.lit(False)).cast("int")).withColumn(
        "branch", F.sum("differs").over(order)
    )
    names = merged.groupBy(*node, "branch").agg(F.sort_array(F.collect_list("segment")).alias("values"))
    named = names.select(*node, F.explode("values").alias("segment"), F.array_join("values", "|").alias("name"))
    by_node = named.groupBy(*node).agg(F.map_from_entries(F.collect_list(F.struct("segment", "name"))).alias("names"))
    return nodes.select(*node, "own").join(by_node, node, "left")


def judge(pages: DataFrame, is_wanted: Column) -> DataFrame:
    """``pages`` with the ``template`` and ``purity`` of each row's ``host`` and ``path``.

    ``is_wanted`` is null for pages without a label.
    """
    page = F.struct(*(pages[c] for c in pages.columns)).alias("page")
    known = pages.select(page, "host", "path", is_wanted.alias("is_wanted"))
    wanted, labelled = known.agg(F.count_if("is_wanted"), F.count("is_wanted")).first()
    segments = F.array_remove(F.split("path", "/"), "")
    tree = store(
        known.select(
            "page", "host", "is_wanted", segments.alias("segments"), F.lit("").alias("template"),
            F.lit((wanted + 1) / (labelled + 1)).alias("purity"), F.lit(True).alias("open"),
        ), "url_tree"
    )
    for level in range(HEIGHT + 1):
        still_open = tree.where("open")
        if still_open.isEmpty():
            break
        segment = F.get("segments", F.lit(level)) if level < HEIGHT else F.lit(None).cast("string")
        at_node = tree.join(_branches(still_open, segment), ["host", "template"], "left")
        goes_on = F.col("open") & segment.isNotNull()
        step = F.concat(F.lit("/"), F.coalesce(F.try_element_at("names", segment), F.lit("*")))
        tree = store(
            at_node.select(
                "page", "host", "is_wanted", "segments",
                F.when(goes_on, F.concat("template", step)).otherwise(F.col("template")).alias("template"),
                F.when(F.col("open"), F.col("own")).otherwise(F.col("purity")).alias("purity"),
                goes_on.alias("open"),
            ), "url_tree"
        )
    return tree.select("page.*", "template", "purity")


def filter_urls(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` of every page.

    ``rules`` maps each rule to ``allow`` or ``block``; their verdicts are the labels.
    """
    host, path = host_and_path(pages["url"])
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowed = [rule for rule, verdict in rules.items() if verdict == ALLOW]
    by_rule = F.when(F.col("rule").isNotNull(), F.col("rule").isin(allowed))
    judged = judge(ruled, by_rule)
    passes = F.coalesce(by_rule, F.col("purity") >= 0.5)
    return judged.select(
        "page_id", "host", "path", "rule", F.when(passes, ALLOW).otherwise(BLOCK).alias("verdict"), "template", "purity"
    )
