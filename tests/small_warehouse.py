"""A small hand-checked warehouse (made-up rows) for exact expectations."""

import datetime

from basketlab.operators.warehouse import Warehouse
from basketlab.schemas import RAW_SCHEMAS
from basketlab.sources.tables import RawTables

DEPARTMENTS = [(1, "produce"), (2, "dairy eggs")]
AISLES = [(1, "fresh fruits"), (2, "yogurt"), (3, "milk")]
PRODUCTS = [(1, "Banana", 1, 1), (2, "Organic Banana", 1, 1), (3, "Greek Yogurt", 2, 2),
            (4, "Whole Milk", 3, 2), (5, "Kefir", 3, 2)]
ORDERS = [(1, 1, "prior", 1, 0, 6, None), (2, 1, "prior", 2, 1, 11, 8.0), (3, 1, "train", 3, 6, 17, 12.0),
          (4, 2, "prior", 1, 0, 21, None), (5, 2, "test", 2, 3, 12, 24.0), (365, 3, "prior", 1, 5, 22, None)]
PRIOR = [(1, 1, 1, 0), (1, 2, 2, 0), (1, 3, 3, 0), (2, 1, 1, 1), (2, 4, 2, 0), (4, 3, 1, 0), (4, 4, 2, 0),
         (365, 1, 1, 0)]
TRAIN = [(3, 1, 1, 1), (3, 3, 2, 1)]
NUTRITION = [("GREEK YOGURT", "a", 400.0, 10.0, 4.0), ("greek yogurt", "a", 400.0, 10.0, 4.0),
             ("Whole Milk", "b", 260.0, 3.0, 5.0), ("Whole Milk", "c", 280.0, 3.0, 5.0),
             ("Banana", None, 370.0, 1.0, 12.0)]
HOLIDAYS = [(datetime.date(2020, 1, 1), "New Year's Day"), (datetime.date(2021, 1, 1), "New Year's Day"),
            (datetime.date(2021, 12, 31), "New Year's Eve")]


def small_warehouse(spark) -> Warehouse:
    raw = RawTables(
        departments=spark.createDataFrame(DEPARTMENTS, RAW_SCHEMAS["departments"]),
        aisles=spark.createDataFrame(AISLES, RAW_SCHEMAS["aisles"]),
        products=spark.createDataFrame(PRODUCTS, RAW_SCHEMAS["products"]),
        shop_orders=spark.createDataFrame(ORDERS, RAW_SCHEMAS["shop_orders"]),
        order_products_prior=spark.createDataFrame(PRIOR, RAW_SCHEMAS["order_products_prior"]),
        order_products_train=spark.createDataFrame(TRAIN, RAW_SCHEMAS["order_products_train"]),
    )
    nutrition = spark.createDataFrame(
        NUTRITION, "product_name string, nutrition_grade_fr string, energy_100g double, "
                   "proteins_100g double, sugars_100g double")
    holidays = spark.createDataFrame(HOLIDAYS, "date date, holiday string")
    return Warehouse.from_raw(raw, nutrition, holidays)
