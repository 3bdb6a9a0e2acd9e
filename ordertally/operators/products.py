"""Product panel operators: filter, sort, cut, share, best and lowest.

A dashboard request carries a product filter, a sort and a top-N. The
selection of every request is computed in one distributed plan without pairing
every request with every product:

* requests with a product list explode their (distinct) names and join the
  per-product sales on the exact product text -- an equi-join whose output is
  bounded by the list lengths; a hot product is handled by Spark's size-checked
  broadcast of the sales table, or by the adaptive skew-join split;
* requests without a filter all see the same global ranking, so each one takes
  ranks 1..top_n of the ranking for its sort, again by equi-join on (sort, rank).
  The ranking is only as deep as the largest top-N any request asks for.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.operators.metrics import global_rank, sales_order

REVENUE = "revenue"
ORDERS = "orders"
DEFAULT_TOP_N = 5


def distinct_products(clean: DataFrame) -> DataFrame:
    """Every exact product text among cleaned orders, the null product included."""
    return clean.select("product").distinct()


def filter_products(sales: DataFrame, selected: Iterable[str] | DataFrame | None) -> DataFrame:
    """Sales rows whose product equals a selected name exactly; an empty or missing choice keeps all.

    ``selected`` is a list of names or a one-column DataFrame of names. Unknown
    names select nothing, repeats change nothing and the null product is never
    selected by a list.
    """
    if selected is None:
        return sales
    if isinstance(selected, DataFrame):
        names = selected.select(F.col(selected.columns[0]).alias("_name")).where(F.col("_name").isNotNull())
        # An empty choice keeps everything: detected in the plan with an EXISTS subquery, not on the driver.
        has_names = names.exists()
        semi = sales.join(names.distinct(), sales["product"] == names["_name"], "left_semi")
        return semi.where(has_names).unionByName(sales.where(~has_names))
    names = [n for n in dict.fromkeys(selected) if n is not None]
    if not names:
        return sales
    return sales.where(F.col("product").isin(names))


def sort_mode(sort_by: Column) -> Column:
    """``revenue`` for a null sort or one reading "revenue" after trimming and ignoring case; else ``orders``."""
    return F.when(sort_by.isNull() | (F.lower(F.trim(sort_by)) == F.lit("revenue")), F.lit(REVENUE)).otherwise(
        F.lit(ORDERS))


def effective_top_n(top_n: Column) -> Column:
    """A null top-N means the default of five; zero or less shows nothing."""
    return F.greatest(F.coalesce(top_n, F.lit(DEFAULT_TOP_N)), F.lit(0))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id.

    Client retries repeat a request as identical rows, so whole-row
    de-duplication keeps one row per id, as a hash aggregate that is partial
    before the shuffle.
    """
    return requests.distinct()


def _normalized_requests(requests: DataFrame) -> DataFrame:
    products = F.col("products")
    return requests.select(
        "request_id",
        sort_mode(F.col("sort_by")).alias("_mode"),
        effective_top_n(F.col("top_n")).alias("_top"),
        F.when(products.isNull() | (F.size(products) == 0), F.lit(None)).otherwise(
            F.array_distinct(F.filter(products, lambda p: p.isNotNull()))).alias("_names"),
        (products.isNull() | (F.size(products) == 0)).alias("_all"),
    )


def _ranked_catalog(sales: DataFrame) -> DataFrame:
    """Every product's rank under both sorts, as (mode, rank, product, sales, orders), ranked without one big task."""
    parts = [global_rank(sales, sales_order(by)).withColumn("_mode", F.lit(mode))
             for mode, by in ((REVENUE, "total_sales"), (ORDERS, "total_orders"))]
    return parts[0].unionByName(parts[1])


def product_selection(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request and shown product: the 1-based rank under the request's sort, sales and orders.

    ``requests`` holds one row per request (see ``distinct_requests``). Filter,
    then sort (revenue or orders descending, nulls last, ties by product
    ascending with null last), then cut at the request's top-N.
    """
    req = _normalized_requests(requests).where(F.col("_top") > 0)

    listed = req.where(~F.col("_all")).select("request_id", "_mode", "_top", F.explode("_names").alias("product"))
    matched = listed.join(sales, "product")
    w = Window.partitionBy("request_id").orderBy(
        F.when(F.col("_mode") == REVENUE, F.col("total_sales")).otherwise(F.col("total_orders")).desc_nulls_last(),
        F.col("product").asc_nulls_last(),
    )
    from_lists = (
        matched.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.col("_top"))
        .select("request_id", "rank", "product", "total_sales", "total_orders")
    )

    unfiltered = req.where(F.col("_all"))
    catalog = _ranked_catalog(sales)
    products = sales.agg(F.count(F.lit(1))).scalar()
    shown = F.least(F.col("_top"), products)
    wanted = unfiltered.where(shown > 0).select(
        "request_id", "_mode", F.explode(F.sequence(F.lit(1), shown)).alias("rank"))
    from_all = wanted.join(catalog, ["_mode", "rank"]).select(
        "request_id", "rank", "product", "total_sales", "total_orders")

    return from_lists.unionByName(from_all).select(
        "request_id", F.col("rank").cast("int").alias("rank"), "product", "total_sales", "total_orders")


def selection_count(selection: DataFrame, requests: DataFrame) -> DataFrame:
    """How many products each request shows; a request that shows none has 0.

    ``requests`` holds one row per request (see ``distinct_requests``).
    """
    counts = selection.groupBy("request_id").agg(F.count(F.lit(1)).alias("selected"))
    ids = requests.select("request_id")
    return ids.join(counts, "request_id", "left").select(
        "request_id", F.coalesce(F.col("selected"), F.lit(0)).cast("bigint").alias("selected"))


def revenue_share(selection: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each shown product's share of its selection's revenue (not of the grand total)."""
    keys = list(keys if keys is not None else ["request_id"])
    total = F.sum("total_sales").over(Window.partitionBy(*keys))
    share = F.when(total != 0, F.try_divide(F.col("total_sales").cast("double"), total.cast("double")))
    return selection.select(*keys, "product", share.alias("share"))


def catalog_share(sales: DataFrame) -> DataFrame:
    """Each product's share of all revenue; the total enters as a scalar subquery, computed once."""
    total = sales.agg(F.sum("total_sales")).scalar()
    share = F.when(total != 0, F.try_divide(F.col("total_sales").cast("double"), total.cast("double")))
    return sales.select("product", "total_sales", share.alias("share"))


def best_and_lowest(selection: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """First- and last-ranked product of each selection with their revenue, whatever the sort was."""
    keys = list(keys if keys is not None else ["request_id"])
    entry = F.struct(F.col("product").alias("p"), F.col("total_sales").alias("s"))
    agg = selection.groupBy(*keys).agg(
        F.min_by(entry, F.col("rank")).alias("_best"),
        F.max_by(entry, F.col("rank")).alias("_lowest"),
    )
    return agg.select(
        *keys,
        F.col("_best.p").alias("best_product"),
        F.col("_best.s").alias("best_sales"),
        F.col("_lowest.p").alias("lowest_product"),
        F.col("_lowest.s").alias("lowest_sales"),
    )


def default_view(sales: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The panel before any input: all products by revenue, top ``n``, shares, best and lowest flags."""
    order = sales_order("total_sales")
    cut = sales.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    w_all = Window.partitionBy()
    ranked = cut.withColumn("rank", F.row_number().over(w).cast("int"))
    total = F.sum("total_sales").over(w_all)
    last = F.max("rank").over(w_all)
    return ranked.select(
        "rank",
        "product",
        "total_sales",
        "total_orders",
        F.when(total != 0, F.try_divide(F.col("total_sales").cast("double"), total.cast("double"))).alias("share"),
        (F.col("rank") == 1).alias("is_best"),
        (F.col("rank") == last).alias("is_lowest"),
    )


# The characters with Unicode's White_Space property.
BLANKS = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def merged_names(sales: DataFrame) -> DataFrame:
    """Per-product sales with spellings that differ in case, outer blanks or Unicode form merged into one product.

    The spelling with the most orders names the product. The null product stays a
    row of its own, without spellings.
    """

    def caseless(names: pd.Series) -> pd.Series:
        decomposed = lambda text: unicodedata.normalize("NFD", text)
        return names.map(lambda x: None if x is None else decomposed(decomposed(x.strip(BLANKS)).casefold()))

    matching = F.pandas_udf(caseless, "string")
    first = F.min(F.struct((-F.col("total_orders")).alias("orders"), "product"))
    return sales.groupBy(matching("product").alias("name")).agg(
        first["product"].alias("product"), F.sort_array(F.collect_list("product")).alias("spellings"),
        F.sum("total_sales").alias("total_sales"), F.sum("total_orders").alias("total_orders")).drop("name")
