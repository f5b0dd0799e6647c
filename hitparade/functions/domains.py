"""Column expressions that parse domain codes of the form ``language[.m][.site]``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAIN_SITE = "main"


def language_code(domain: str = "domain_code") -> Column:
    """Return the segment before the first dot, or the whole code if it has no dot."""
    return F.substring_index(domain, ".", 1)


def is_mobile(domain: str = "domain_code") -> Column:
    """Return whether the second segment of the domain code is ``m``."""
    return F.split_part(domain, F.lit("."), F.lit(2)) == "m"


def platform(domain: str = "domain_code") -> Column:
    return F.when(is_mobile(domain), "mobile").otherwise("desktop")


def site(domain: str = "domain_code") -> Column:
    """Return the segments after the language and mobile marker, or ``main`` if there are none."""
    segments = F.split(domain, r"\.")
    site_segments = F.slice(
        segments, F.when(is_mobile(domain), 3).otherwise(2), F.size(segments)
    )
    return F.when(F.size(site_segments) == 0, MAIN_SITE).otherwise(
        F.array_join(site_segments, ".")
    )
