"""The clean warehouse: the raw basket tables with the warehouse rules applied.

Rules (every table: repeated identical rows are kept once):

* departments and aisles are kept whole;
* products are kept when the name has at most 200 characters and both the
  aisle and the department exist;
* orders are kept when ``order_dow`` is 0-6 and ``order_hour_of_day`` is 0-23;
  ``eval_set`` is kept as given;
* prior and train lines are kept when ``reordered`` is 0 or 1 and both the
  order and the product are kept.

Layout. The line tables are the large facts. They are hash-partitioned on
``order_id`` once, and deduplicated and joined to the orders inside that
partitioning, so per-order aggregates (basket sizes, distinct aisles per
basket) need no further shuffle. ``order_id`` is not skewed; ``product_id`` is
(one product is on a tenth of all lines), so per-product work is aggregated
map-side first (``lines_by_product``) and only then joined to products.

Departments and aisles are fixed-size dimensions and are broadcast by hint.
Products and orders grow with the data and are left to adaptive execution,
which broadcasts them only when their measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise keeps a
shuffled join (with skew splitting). Above ``FEW_PRODUCTS`` products, single
lines are joined to them without a sort.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.sources.store import TableStore
from basketlab.sources.tables import RawTables, read_table

ORDER_COLUMNS = (
    "order_id", "user_id", "eval_set", "order_number", "order_dow",
    "order_hour_of_day", "days_since_prior_order",
)
LINE_COLUMNS = ("order_id", "product_id", "add_to_cart_order", "reordered")
PRODUCT_COLUMNS = ("product_id", "product_name", "aisle_id", "department_id")
MAX_PRODUCT_NAME = 200
# Lines are compact on disk and in shuffles but not in a sort or a hash table.
LINES_PER_TASK = 1_000_000
# Spark broadcasts this many products by default, and at most about twice as many.
FEW_PRODUCTS = 250_000


def order_rules() -> Column:
    """True for an order the warehouse accepts."""
    return F.col("order_dow").between(0, 6) & F.col("order_hour_of_day").between(0, 23)


def line_tasks(lines: DataFrame, per_task: int | None = None) -> int:
    """How many tasks share the lines, so that none holds many more than ``per_task`` (None: ``LINES_PER_TASK``).

    Left to its size in bytes, a task would get several million lines once tables are large.
    Parquet files answer the count from their footers.
    """
    return max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // (per_task or LINES_PER_TASK)))


def clean_orders(shop_orders: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct order rows with day and hour in range, partitioned by order_id."""
    return _dealt(shop_orders, tasks, "order_id").distinct().where(order_rules())


def _dealt(df: DataFrame, tasks: int | None, key: str) -> DataFrame:
    return df.repartition(tasks, key) if tasks else df.repartition(key)


def clean_products(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct products with a name of at most 200 characters and known aisle and department."""
    return (
        products.distinct()
        .where(F.char_length("product_name") <= MAX_PRODUCT_NAME)
        .join(F.broadcast(aisles.select("aisle_id")), "aisle_id", "left_semi")
        .join(F.broadcast(departments.select("department_id")), "department_id", "left_semi")
        .select(*PRODUCT_COLUMNS)
    )


def distinct_lines(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct line rows with a valid reorder flag, hash-partitioned by order_id."""
    return _dealt(lines, tasks, "order_id").distinct().where(F.col("reordered").isin(0, 1))


def lines_with_orders(lines: DataFrame, orders: DataFrame, tasks: int | None = None) -> DataFrame:
    """Lines of kept orders, carrying the order's columns.

    An inner join is a semi-join here because kept orders are distinct rows and
    rows sharing an order_id are copies, so each line meets one order.
    """
    return distinct_lines(lines, tasks).join(orders, "order_id").select(
        *LINE_COLUMNS, *[c for c in ORDER_COLUMNS if c != "order_id"]
    )


@dataclass(frozen=True)
class Warehouse:
    """The eight warehouse tables (the last two optional) as lazy DataFrames."""

    departments: DataFrame
    aisles: DataFrame
    products: DataFrame
    orders: DataFrame
    # Lines of kept orders with the order's columns; product not yet checked.
    prior_of_kept_orders: DataFrame
    train_of_kept_orders: DataFrame
    product_enriched: DataFrame | None = None
    holiday_features: DataFrame | None = None
    # Tasks that share the prior lines (None: as Spark decides).
    tasks: int | None = None
    # More products than ``FEW_PRODUCTS``.
    many_products: bool = False

    @classmethod
    def from_raw(
        cls,
        raw: RawTables,
        product_enriched: DataFrame | None = None,
        holiday_features: DataFrame | None = None,
    ) -> "Warehouse":
        departments = raw.departments.distinct()
        aisles = raw.aisles.distinct()
        tasks = line_tasks(raw.order_products_prior)
        orders = clean_orders(raw.shop_orders, tasks)
        return cls(
            departments=departments,
            aisles=aisles,
            products=clean_products(raw.products, aisles, departments),
            orders=orders,
            prior_of_kept_orders=lines_with_orders(raw.order_products_prior, orders, tasks),
            train_of_kept_orders=lines_with_orders(raw.order_products_train, orders, tasks),
            product_enriched=product_enriched,
            holiday_features=holiday_features,
            tasks=tasks,
            many_products=raw.products.count() > FEW_PRODUCTS,
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str, with_nutrition: bool = False,
             with_holidays: bool = False) -> "Warehouse":
        """Clean warehouse over the raw tables in ``folder``.

        ``with_nutrition`` and ``with_holidays`` also load the raw nutrition
        export and holiday file with their load rules.
        """
        from basketlab.sources.loaders import holiday_features, product_enriched

        pe = product_enriched(read_table(spark, folder, "food_facts")) if with_nutrition else None
        hf = holiday_features(read_table(spark, folder, "holiday_dates")) if with_holidays else None
        return cls.from_raw(RawTables.read(spark, folder), pe, hf)

    @classmethod
    def stored(cls, store: TableStore) -> "Warehouse":
        """The warehouse as a load has written it; its rows are clean and are only joined."""
        orders = store.read("orders")
        tasks = line_tasks(store.read("order_products_prior"))

        def with_order(lines: str) -> DataFrame:
            return _dealt(store.read(lines), tasks, "order_id").join(orders, "order_id").select(*LINE_COLUMNS, *[c for c in ORDER_COLUMNS if c != "order_id"])

        committed = store.committed()
        return cls(
            departments=store.read("departments"),
            aisles=store.read("aisles"),
            products=store.read("products"),
            orders=orders,
            prior_of_kept_orders=with_order("order_products_prior"),
            train_of_kept_orders=with_order("order_products_train"),
            tasks=tasks,
            many_products=store.row_count("products") > FEW_PRODUCTS,
            **{name: store.read(name) for name in ("product_enriched", "holiday_features") if name in committed},
        )

    # -- derived views -------------------------------------------------

    def dealt_by(self, lines: DataFrame, key: str) -> DataFrame:
        """Prior lines with equal ``key`` (not a skewed one) in one task, about as many lines in each."""
        return _dealt(lines, self.tasks, key)

    def _of_products(self, lines: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
        """Single lines joined to their products.

        Many products are shuffled and looked up in a hash table per task, and the lines stream past it.
        A sort would hold all lines of a task, and those of a hot product share one.
        """
        return lines.join(products.hint("shuffle_hash") if self.many_products else products, "product_id", how)

    @cached_property
    def prior_detail(self) -> DataFrame:
        """Warehouse prior lines with their order's columns (order and product kept)."""
        return self._of_products(self.prior_of_kept_orders, self.products.select("product_id"), "left_semi")

    @cached_property
    def train_detail(self) -> DataFrame:
        return self._of_products(self.train_of_kept_orders, self.products.select("product_id"), "left_semi")

    @property
    def prior(self) -> DataFrame:
        """The warehouse prior line table."""
        return self.prior_detail.select(*LINE_COLUMNS)

    @property
    def train(self) -> DataFrame:
        """The warehouse train line table."""
        return self.train_detail.select(*LINE_COLUMNS)

    def prior_with_products(self) -> DataFrame:
        """Warehouse prior lines with order columns and the product's name, aisle and department ids."""
        return self._of_products(self.prior_of_kept_orders, self.products)

    def lines_by_product(self, *aggs: Column) -> DataFrame:
        """Per-product aggregates of warehouse prior lines, joined to the product.

        The aggregate runs before the join, so each task combines its own rows
        first and a hot product leaves one row per task, not one per line.
        The inner join to products applies the product rule.
        """
        per_product = self.prior_of_kept_orders.groupBy("product_id").agg(*aggs)
        return per_product.join(self.products, "product_id")

    def with_aisle(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.aisles), "aisle_id")

    def with_department(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.departments), "department_id")
