"""Repeatable synthetic customers, products, orders and order lines.

The generators follow fixed formulas of the row number ``i`` (1-based),
computed independently from ``spark.range`` so generation is spread over all
tasks and gives the same rows at any partitioning. Where a product is drawn
at random, the draw is a hash of ``(seed, order, slot, attempt)`` instead of a
stateful random generator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Word lists of the synthetic data, in order (0-based position = i mod length).
FIRST_NAMES = ["John", "Jane", "Michael", "Sarah", "David", "Emily", "Robert", "Lisa", "James", "Maria",
               "William", "Jennifer", "Richard", "Linda", "Thomas", "Patricia", "Christopher", "Barbara",
               "Daniel", "Elizabeth"]
LAST_NAMES = ["Smith", "Johnson", "Williams", "Brown", "Jones", "Garcia", "Miller", "Davis", "Rodriguez",
              "Martinez", "Hernandez", "Lopez", "Gonzalez", "Wilson", "Anderson", "Thomas", "Taylor", "Moore",
              "Jackson", "Martin"]
CITIES = ["Vilnius", "Kaunas", "Klaipeda", "Siauliai", "Panevezys", "Alytus", "Marijampole", "Mazeikiai",
          "Jonava", "Utena", "Kedainiai", "Telsiai", "Visaginas", "Taurage", "Ukmerge", "Plunge", "Kretinga",
          "Silute", "Radviliskis", "Palanga"]
COUNTRIES = ["Lithuania", "Latvia", "Estonia", "Poland", "Germany", "Sweden", "Denmark", "Finland", "Norway",
             "Netherlands"]
PRODUCT_NAMES = ["Laptop", "Smartphone", "Tablet", "Headphones", "Mouse", "Keyboard", "Monitor", "Printer",
                 "Scanner", "Webcam", "Microphone", "Speaker", "Router", "Switch", "Cable", "Adapter", "Charger",
                 "Battery", "Case", "Stand"]
CATEGORIES = ["Electronics", "Computers", "Mobile", "Accessories", "Audio", "Networking", "Storage", "Gaming",
              "Office", "Home"]

# Default sizes; jobs that read existing tables use those tables' sizes.
SEED_CUSTOMERS = 10_000
SEED_PRODUCTS = 8_000
SEED_ORDERS = 100_000
FIXED_SLOTS = 20          # slots 1..20 of an order take a fixed product
MAX_SLOTS = 100           # an order has 1 + i mod 100 slots
DRAW_ATTEMPTS = 11        # random slots give up after this many collisions
DAYS_SPREAD = 730         # orders spread over this many days before as_of
DEFAULT_AS_OF = dt.datetime(2025, 12, 31, 0, 0, 0)
DEFAULT_SEED = 42


def _pick(words: list[str], i: Column) -> Column:
    """``words[i mod len(words)]`` with 0-based positions."""
    return F.element_at(F.array(*[F.lit(w) for w in words]), (F.pmod(i, F.lit(len(words))) + 1).cast("int"))


def _rows(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    return spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "i")


def gen_customers(spark: SparkSession, n: int = SEED_CUSTOMERS, partitions: int | None = None) -> DataFrame:
    i = F.col("i")
    details = F.to_json(F.struct(
        _pick(COUNTRIES, i).alias("country"),
        _pick(CITIES, i).alias("city"),
        (F.lit(10000) + F.pmod(i, F.lit(90000))).cast("int").alias("zip_code"),
        F.concat(F.lit("+370"), (F.lit(60000000) + F.pmod(i, F.lit(9999999))).cast("string")).alias("phone")))
    return _rows(spark, n, partitions).select(
        i.alias("id"), _pick(FIRST_NAMES, i).alias("first_name"), _pick(LAST_NAMES, i).alias("last_name"),
        F.concat(F.lit("customer"), i.cast("string"), F.lit("@example.com")).alias("email"),
        details.alias("details"))


def gen_products(spark: SparkSession, n: int = SEED_PRODUCTS, partitions: int | None = None) -> DataFrame:
    i = F.col("i")
    return _rows(spark, n, partitions).select(
        i.alias("id"), F.concat(_pick(PRODUCT_NAMES, i), F.lit(" "), i.cast("string")).alias("name"),
        _pick(CATEGORIES, i).alias("category"),
        (F.lit(10) + F.pmod(i, F.lit(990))).cast("decimal(10,2)").alias("price"))


def gen_orders(spark: SparkSession, n: int = SEED_ORDERS, n_customers: int = SEED_CUSTOMERS,
               as_of: dt.datetime = DEFAULT_AS_OF, partitions: int | None = None) -> DataFrame:
    i = F.col("i")
    start = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    days = F.pmod(i, F.lit(DAYS_SPREAD)).cast("int")
    return _rows(spark, n, partitions).select(
        i.alias("id"), (F.lit(1) + F.pmod(i, F.lit(n_customers))).alias("customer_id"),
        (start - F.make_dt_interval(days)).alias("created_at"))


def _slot_product(i: Column, j: Column, used: Column, n_products: int, seed: int) -> Column:
    """The product of slot ``j`` of order ``i`` given the products already
    used; 0 marks a skipped slot."""
    fixed = F.lit(1) + F.pmod(i + j, F.lit(n_products))
    draws = [F.lit(1) + F.pmod(F.xxhash64(F.lit(seed), i, j, F.lit(a)), F.lit(n_products))
             for a in range(DRAW_ATTEMPTS)]
    # Later draws are only evaluated when earlier ones collide.
    chosen = F.when(~F.array_contains(used, draws[0]), draws[0])
    for d in draws[1:]:
        chosen = chosen.when(~F.array_contains(used, d), d)
    drawn = chosen.otherwise(F.lit(0).cast("bigint"))
    return F.when(j <= FIXED_SLOTS, fixed).otherwise(drawn)


def expand_order_slots(orders: DataFrame, n_products: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Order lines for orders given as ``i`` (order number = id): one row per
    filled slot with distinct products within the order."""
    if n_products < FIXED_SLOTS:
        raise ValueError(f"need at least {FIXED_SLOTS} products, got {n_products}")
    i = F.col("i")
    n_slots = (F.lit(1) + F.pmod(i, F.lit(MAX_SLOTS))).cast("int")
    empty = F.array().cast("array<bigint>")
    picked = F.aggregate(
        F.sequence(F.lit(1), n_slots), empty,
        lambda used, j: F.array_append(used, _slot_product(i, j.cast("bigint"), used, n_products, seed)))
    exploded = orders.select(i, F.posexplode(picked).alias("pos", "product_id"))
    j = F.col("pos") + 1
    return (exploded.where(F.col("product_id") > 0)
            .select((i * F.lit(MAX_SLOTS) + j).cast("bigint").alias("id"), i.alias("order_id"),
                    "product_id", (F.lit(1) + F.pmod(j, F.lit(50))).cast("int").alias("quantity")))


def gen_order_items(spark: SparkSession, n_orders: int = SEED_ORDERS, n_products: int = SEED_PRODUCTS,
                    seed: int = DEFAULT_SEED, partitions: int | None = None) -> DataFrame:
    return expand_order_slots(_rows(spark, n_orders, partitions), n_products, seed)


def distinct_ids(df: DataFrame, col: str = "id") -> int:
    """The number of distinct ids of a table (one scalar, computed by Spark)."""
    return df.select(col).distinct().count()
