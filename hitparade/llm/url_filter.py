"""URL classification using explicit rules and a tree of path templates learned per host.

Paths are first normalized to *shapes* by replacing numbers and identifiers with wildcards. The tree
is then built from the shape counts, one branch point at a time. A segment keeps its own branch if
it is frequent and not known to behave like its siblings. All other segments merge into the ``*``
branch, along with their subtrees. A template is rejected if, after smoothing, nearly all of its
labelled URLs are bad.

Only built-in DataFrame functions are used, and no step collects an entire host into one task.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.operators.joins import join_null_safe, join_spread
from hitparade.storage import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER = (
    r"(?i)(?<![0-9a-z-])(?=[a-f-]*+[0-9])(?=[0-9-]*+[a-f])[0-9a-f-]{16,}+(?![g-z])"
)
_COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class Rule:
    """Allow or block the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError("a rule's verdict is 'allow' or 'block'")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Thresholds for merging branches and rejecting templates.

    A segment becomes a wildcard if it has fewer than ``min_urls`` URLs, or if it has at least
    ``min_labels`` labels and its bad-label rate is within ``max_z`` standard errors of its
    siblings'. A template's purity is its bad-label rate, smoothed with ``prior_labels``
    pseudo-counts at the overall rate (capped at 0.5). Templates with a purity of at least
    ``min_purity`` are rejected.
    """

    min_urls: int = 5
    min_labels: int = 3
    max_z: float = 2.0
    prior_labels: float = 2.0
    min_purity: float = 0.7
    levels: int | None = None


def url_host(url: Column | str) -> Column:
    """Extract the host, between the first ``://`` and ``/``, ``?`` or ``#``, and lowercase A-Z."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    config: TemplateTreeConfig = TemplateTreeConfig(),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each row's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``is_bad`` is the row's label, or null if unlabelled. The longest matching rule sets the
    verdict, with block taking precedence over allow on ties. If no rule matches, the template sets
    it. Tree depth is unlimited unless ``config.levels`` is set, in which case the last level holds
    the remainder of any longer path.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows are all counted
    and returned. Without labels, no template is rejected. Other columns are ignored.
    """
    normalized_path = F.regexp_replace(
        F.regexp_replace("path", _IDENTIFIER, "{id}"), "[0-9]+", "{n}"
    )
    urls = pages.select(
        F.col(id_column).alias("page_id"),
        url_host(url_column).alias("host"),
        url_path(url_column).alias("path"),
        is_bad.cast("boolean").alias("is_bad"),
    ).withColumn("shape", F.btrim(normalized_path, F.lit("/")))
    urls = materialize(urls, "urls")
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    templates = materialize(_infer_templates(shapes, config), "url-templates")

    rule = _match_longest_rule(rules)
    template_verdict = F.when(F.col("purity") >= config.min_purity, "block").otherwise(
        "allow"
    )
    return join_spread(urls, templates, ["host", "shape"], "urls").select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("STRUCT<name: STRING, verdict: STRING>")
    )
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict), reverse=True
    ):
        is_match = dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(
            rule.path
        )
        fields = F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        matched_rule = matched_rule.when(is_match, F.struct(*fields))
    return matched_rule


def _infer_templates(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the ``urls`` count, ``template`` and template ``purity`` for each host and shape."""
    segments = F.array_remove(F.split("shape", "/+", config.levels or -1), "")
    shapes = shapes.withColumns({"template": F.lit(""), "rest": segments})
    iterations = [materialize(shapes, "url-shapes")]
    totals = iterations[0].agg(F.sum("labelled"), F.sum("bad")).first()
    labelled_count, bad_count = (total or 0 for total in totals)
    while not (pending := iterations[-1].filter("size(rest) > 0")).isEmpty():
        iterations.append(materialize(_extend_templates(pending, config), "url-shapes"))
    shapes = reduce(lambda acc, df: acc.unionByName(df), iterations).filter(
        "size(rest) = 0"
    )

    prior = config.prior_labels * min(0.5, bad_count / max(1, labelled_count))
    purity = F.try_divide(F.sum("bad") + prior, F.sum("labelled") + config.prior_labels)
    leaves = shapes.groupBy("host", "template").agg(
        purity.alias("purity"), F.count("*").alias("shapes")
    )
    scored = join_spread(
        shapes, materialize(leaves, "url-leaves"), ["host", "template"], "shapes"
    )
    return scored.selectExpr(
        "host",
        "shape",
        "urls",
        "if(template = '', '/', template) AS template",
        "purity",
    )


def _extend_templates(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Move segments from each shape's ``rest`` to its template, through the next branch point.

    Merged segments become ``*``. All shapes of a template share a common prefix (``stem``) before
    the branch point, so long paths need no more iterations than short ones.
    """
    shapes = shapes.withColumn(
        "parent", F.unhex(F.sha2(F.concat("host", "template"), 256))
    )
    branches = materialize(_compute_branches(shapes, config), "url-branches")
    prefixes = materialize(_find_common_prefixes(branches), "url-stems")
    base_columns = ["host", "shape", *_COUNT_COLUMNS]
    extended = join_spread(shapes, prefixes, ["parent"], "all_shapes").selectExpr(
        *base_columns,
        "parent",
        "concat_ws('/', template, slice(stem, 1, size(rest))) AS template",
        "size(stem) AS level",
        "get(rest, size(stem)) AS segment",
        "slice(rest, size(stem) + 2, size(rest)) AS rest",
    )
    join_keys = ["parent", "level", "segment"]
    literal_branches = branches.filter("segment IS NOT NULL").select(
        *join_keys, "shapes"
    )
    joined = join_spread(
        extended.filter("segment IS NOT NULL"),
        literal_branches,
        join_keys,
        "shapes",
        "left",
    )
    segment = F.expr("if(shapes IS NULL, '*', segment)")
    branched = joined.select(
        *base_columns, F.concat_ws("/", "template", segment).alias("template"), "rest"
    )
    return branched.unionByName(
        extended.filter("segment IS NULL").select(*branched.columns)
    )


def _compute_branches(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return every ``level`` below each parent, with any ``segment`` that keeps its own branch.

    All of a parent's shapes are evaluated together, which is valid down to its first branch point.
    """
    level_keys = ["parent", "level"]
    branches = (
        shapes.select(
            "parent", *_COUNT_COLUMNS, F.posexplode("rest").alias("level", "segment")
        )
        .groupBy(*level_keys, "segment")
        .agg(
            F.count("*").alias("shapes"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )
    level_totals = branches.groupBy(*level_keys).agg(
        *(F.sum(name).alias(f"all_{name}") for name in ("shapes", "labelled", "bad"))
    )
    # Two-proportion z-test of a branch against its siblings, in cross-multiplied form.
    pooled_rate = F.try_divide("all_bad", "all_labelled")
    sibling_share = 1 - F.try_divide("labelled", "all_labelled")
    variance = F.col("labelled") * pooled_rate * (1 - pooled_rate) * sibling_share
    is_significant = (
        F.pow(F.col("bad") - F.col("labelled") * pooled_rate, 2)
        > config.max_z**2 * variance + 1e-9
    )
    keep_branch = (
        (F.col("labelled") < config.min_labels) | (sibling_share == 0) | is_significant
    )
    frequent_branches = branches.filter(F.col("urls") >= config.min_urls)
    return join_null_safe(level_totals, frequent_branches, level_keys, "left").select(
        *level_keys,
        F.when(keep_branch, F.col("segment")).alias("segment"),
        "shapes",
        "all_shapes",
    )


def _find_common_prefixes(branches: DataFrame) -> DataFrame:
    """Return, per parent, the segments before the first level at which its shapes diverge."""
    levels = branches.groupBy("parent", "level", "all_shapes").agg(
        F.expr("nvl(max(segment), '*') AS step"),
        F.expr("any(segment IS NOT NULL AND shapes < all_shapes) AS forks"),
    )
    parents = levels.groupBy("parent").agg(
        F.expr("max(all_shapes) AS all_shapes"),
        F.expr("sort_array(collect_list((level, step))).step AS steps"),
        F.expr("int(nvl(min(level) FILTER (WHERE forks), count(*))) AS fork"),
    )
    return parents.selectExpr("parent", "all_shapes", "slice(steps, 1, fork) AS stem")
