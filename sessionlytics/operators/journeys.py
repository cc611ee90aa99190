"""Reports that follow visitors through their visits, and visits through their pages:
order attribution, checkout funnel, retention, related pages and searches.

Rows with the same visitId are copies of one visit, which counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlytics.functions import fields
from sessionlytics.functions.timekeys import PACIFIC, bucket, bucket_key, local_seconds
from sessionlytics.operators.ordering import carry_last
from sessionlytics.operators.reports import top_per_group
from sessionlytics.sources.workdir import stored

CHECKOUT_PAGES = ("/basket.html", "/yourinfo.html", "/payment.html", "/revieworder.html", "/ordercompleted.html")
SEARCH_PAGE = "/asearch.html?"
# Written for orders of buyers whom no source has brought.
DIRECT = "(direct)"
# Pages of a visit that one task pairs with each other at once.
PAGE_BLOCK = 200
# A page with at least this part of all page views is looked up where its visits are.
COMMON_PAGE = 1 / 1000


def _day(tz: str) -> Column:
    return bucket(local_seconds("visitStartTime", tz), "day")


def order_attribution(sessions: DataFrame, order_page: str = CHECKOUT_PAGES[-1], tz: str = PACIFIC) -> DataFrame:
    """Orders per local day and the source that brought the buyer: ``date, source, orders``.

    An order is a visit with a hit on ``order_page``. Its source is that of the visitor's
    latest visit so far, the order's own included, that came from a known source other
    than a direct visit, or ``(direct)``. Visits without a visitor id stand alone.

    Visits are sorted over all partitions and sources carried along, so one visitor's
    many visits are spread over tasks.
    """
    source = F.col("trafficSource.source")
    label = F.when(source.isNotNull() & (source != DIRECT), fields.source_label())
    is_order = F.coalesce(F.array_contains("hits.page.pagePath", order_page), F.lit(False))
    visits = (
        sessions.select("visitId", "fullVisitorId", "visitStartTime", label.alias("label"), is_order.alias("is_order"))
        .where("is_order OR label IS NOT NULL")
        .groupBy("visitId")
        .agg(F.min(F.struct("fullVisitorId", "visitStartTime", "label", "is_order")).alias("v"))
        .select("visitId", "v.*")
    )
    known = carry_last(visits.where("fullVisitorId IS NOT NULL"), "fullVisitorId", ["visitStartTime", "visitId"], "label")
    orders = known.unionByName(visits.where("fullVisitorId IS NULL")).where("is_order")
    counted = orders.groupBy(_day(tz).alias("_d"), F.coalesce("label", F.lit(DIRECT)).alias("source")).agg(F.count(F.lit(1)).alias("orders"))
    return counted.select(bucket_key(F.col("_d"), "day").alias("date"), "source", "orders")


def steps_reached(pages: Column, steps: Sequence[str]) -> Column:
    """How many of ``steps`` the array ``pages`` holds in their order, from the first on,
    whatever lies between them; 0 for a null array.
    """
    path = F.array(*[F.lit(s) for s in steps])

    def go_on(reached: Column, page: Column) -> Column:
        return reached + F.when(page == F.get(path, reached), 1).otherwise(0)

    return F.coalesce(F.aggregate(pages, F.lit(0), go_on), F.lit(0))


def checkout_funnel_per_day(sessions: DataFrame, steps: Sequence[str] = CHECKOUT_PAGES, tz: str = PACIFIC) -> DataFrame:
    """Visits per local day that get at least so far through the checkout: ``date, step,
    page, visits``, with a row for every step from 0 (each visit) on.
    """
    reached = steps_reached(F.col("hits.page.pagePath"), steps)
    visits = sessions.groupBy("visitId").agg(F.min(F.struct(_day(tz).alias("day"), reached.alias("reached"))).alias("v"))
    counts = [F.count_if(F.col("v.reached") >= n).alias(f"n{n}") for n in range(len(steps) + 1)]
    counted = visits.groupBy(F.col("v.day").alias("_d")).agg(*counts)
    rows = F.array(*[
        F.struct(F.lit(n).alias("step"), F.lit(page).cast("string").alias("page"), F.col(f"n{n}").alias("visits"))
        for n, page in enumerate((None, *steps))
    ])
    return counted.select("_d", F.inline(rows)).select(bucket_key(F.col("_d"), "day").alias("date"), "step", "page", "visits")


def visitor_retention(sessions: DataFrame, tz: str = PACIFIC) -> DataFrame:
    """Of the visitors first seen on a local day, how many visit so many days later:
    ``first_day, days_later, visitors, cohort`` (all visitors of that first day). Visits
    without a visitor id are left out.

    A visitor's visits are reduced to their days before they meet.
    """
    days = sessions.where("fullVisitorId IS NOT NULL").select("fullVisitorId", _day(tz).alias("day")).distinct()
    # At most one row per day for each visitor.
    first = F.min("day").over(Window.partitionBy("fullVisitorId"))
    counted = days.select(first.alias("first"), (F.col("day") - F.col("first")).cast("int").alias("days_later"))
    counted = counted.groupBy("first", "days_later").agg(F.count(F.lit(1)).alias("visitors"))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first"))
    return counted.select(bucket_key(F.col("first"), "day").alias("first_day"), "days_later", "visitors", cohort.alias("cohort"))


def _page_pairs(visits: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` (a.id < b.id) of the ``pages`` of each visit. Visits of many pages
    are cut into blocks, and each pair of blocks goes to a task of its own.
    """
    blocks = F.ceil(F.size("pages") / PAGE_BLOCK).cast("int")
    # Blocks hold sorted pages, so only later blocks can hold larger ones.
    small = visits.where(blocks <= 1).select(F.col("pages").alias("x"), F.col("pages").alias("y"))
    large = visits.where(blocks > 1).withColumn("blocks", blocks).select("pages", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"))
    large = large.select("pages", "i", F.explode(F.sequence("i", F.col("blocks") - 1)).alias("j"))
    block = [F.slice("pages", F.col(k) * PAGE_BLOCK + 1, PAGE_BLOCK) for k in ("i", "j")]
    large = large.select(block[0].alias("x"), block[1].alias("y")).repartition(F.xxhash64("x", "y"))
    either = small.unionByName(large)
    return either.select(F.explode("x").alias("a"), "y").select("a", F.explode("y").alias("b")).where("a.id < b.id")


def _numbered(seen: DataFrame, pages: DataFrame) -> DataFrame:
    """``seen`` (a row per visit and page) with the columns of ``pages``.

    The few pages that are in many visits, at most 1 / ``COMMON_PAGE``, are broadcast, so
    no task gets all visits of one of them. The others meet their visits in a shuffle.
    """
    views = pages.agg(F.sum("visits")).first()[0] or 0
    common = F.broadcast(pages.where(F.col("visits") >= views * COMMON_PAGE))
    others = seen.join(common, "page", "left_anti").join(pages, "page")
    return seen.join(common, "page").unionByName(others)


def related_pages(sessions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages most closely tied to each page: ``page, rank, related, together,
    share``. ``together`` is the number of visits with both pages, and ``share`` its share of
    the visits with either. Ties go by path in binary order.

    Pages are numbered in the order of their paths, and pairs are counted as numbers
    before they meet, so a page in most visits is combined in each task first.
    """
    visits = sessions.select("visitId", F.array_distinct(F.array_compact("hits.page.pagePath")).alias("pages"))
    visits = visits.groupBy("visitId").agg(F.min("pages").alias("pages"))
    seen = stored(visits.select("visitId", F.explode("pages").alias("page")), "visit-pages")
    counted = seen.groupBy("page").agg(F.count(F.lit(1)).alias("visits")).orderBy("page")
    pages = stored(counted.withColumn("id", F.monotonically_increasing_id()), "pages")
    of_visit = F.sort_array(F.collect_list(F.struct("id", "visits"))).alias("pages")
    together = _page_pairs(_numbered(seen, pages).groupBy("visitId").agg(of_visit))
    pairs = together.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
    share = F.col("together") / (F.col("a.visits") + F.col("b.visits") - F.col("together"))
    pairs = pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), "together", share.alias("share"))
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "together", "share")
    best = top_per_group(both.select("p.*", "together", "share"), ["a"], [F.desc("share"), F.col("b")], k)
    names = pages.select("id", "page")
    named = best.join(names.toDF("a", "page"), "a").join(names.toDF("b", "related"), "b")
    return named.select("page", "rank", "related", "together", "share")


def decoded_parameter(text: Column) -> Column:
    """A query parameter as typed: ``+`` is a space and ``%XX`` a byte of UTF-8. A text with
    a part that cannot be read so stays as it is.
    """
    decoded = F.try_url_decode(text)
    # Bytes that are no UTF-8 are read as U+FFFD, which the text may also hold itself.
    unknown = "\ufffd"
    written = F.regexp_count(text, F.lit(f"{unknown}|(?i:%EF%BF%BD)"))
    readable = ~text.rlike("%(?![0-9A-Fa-f]{2})") & (F.regexp_count(decoded, F.lit(unknown)) == written)
    return F.when(readable, decoded).otherwise(text)


def search_term(page: Column) -> Column:
    """The term that a results page was opened for; null for other pages and empty terms."""
    parameters = F.split(F.substr(page, F.lit(len(SEARCH_PAGE) + 1)), "&", -1)
    query = F.get(F.filter(parameters, lambda p: p.startswith("q=")), F.lit(0))
    typed = F.when(page.startswith(SEARCH_PAGE), F.substr(query, F.lit(3)))
    return F.when(typed != "", decoded_parameter(typed))


def search_terms(sessions: DataFrame, order_page: str = CHECKOUT_PAGES[-1]) -> DataFrame:
    """What visitors search for: ``term, visits`` with a search for it, ``orders`` (those
    that open the order page after one) and ``left`` (those that end on one).

    Searches are reduced to one row per visit and term, which also makes copies of a visit
    one; a term in most visits is then counted in each task first.
    """
    pages = F.col("hits.page.pagePath")
    searching = sessions.where(F.exists(pages, lambda p: p.startswith(SEARCH_PAGE)))
    ordered = F.array_max(F.transform(pages, lambda p, i: F.when(p == order_page, i)))
    hits = searching.select("visitId", ordered.alias("ordered"), F.size(pages).alias("hits"), F.posexplode(pages).alias("at", "page"))
    searches = hits.withColumn("term", search_term(F.col("page"))).where("term IS NOT NULL")
    of_visit = searches.groupBy("visitId", "term").agg(
        F.coalesce(F.bool_or(F.col("ordered") > F.col("at")), F.lit(False)).alias("ordered"),
        F.bool_or(F.col("at") == F.col("hits") - 1).alias("last"),
    )
    return of_visit.groupBy("term").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("ordered").alias("orders"), F.count_if("last").alias("left")
    )
