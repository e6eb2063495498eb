"""Schemas and readers for the two source systems: retail flat files and web shop JSON."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_CUSTOMER_FIELDS = dict(
    customerid=_TEXT,
    firstname=_TEXT,
    lastname=_TEXT,
    email=_TEXT,
    phone=_TEXT,
    address=_TEXT,
    city=_TEXT,
    country=_TEXT,
    age=_LONG,
    gender=_TEXT,
)
_PRODUCT_FIELDS = dict(
    productid=_TEXT, productname=_TEXT, category=_TEXT, price=_DOUBLE
)
_CHANGE_FIELDS = dict(update_id=_LONG, changed_at=TimestampNTZType())

SCHEMAS = {
    "retail_customers": _record(row_label=_LONG, **_CUSTOMER_FIELDS),
    "retail_products": _record(row_label=_LONG, **_PRODUCT_FIELDS),
    "retail_transactions": _record(
        row_label=_LONG,
        transactionid=_TEXT,
        customerid=_TEXT,
        productid=_TEXT,
        timestamp=_TEXT,
        quantity=_LONG,
    ),
    "retail_customer_updates": _record(**_CHANGE_FIELDS, **_CUSTOMER_FIELDS),
    "retail_product_updates": _record(**_CHANGE_FIELDS, **_PRODUCT_FIELDS),
    "retail_drop_lines": _record(line_id=_LONG, file_name=_TEXT, line=_TEXT),
    "retail_delivery_files": _record(
        file_id=_LONG, feed=_TEXT, file_name=_TEXT, content=_TEXT
    ),
    "shop_products": _record(
        id=_LONG,
        title=_TEXT,
        price=_DOUBLE,
        description=_TEXT,
        category=_TEXT,
        image=_TEXT,
        rating=_record(rate=_DOUBLE, count=_LONG),
    ),
    "shop_carts": _record(
        id=_LONG,
        userid=_LONG,
        date=_TEXT,
        products=ArrayType(_record(productid=_LONG, quantity=_LONG)),
    ),
    "shop_users": _record(
        id=_LONG,
        email=_TEXT,
        username=_TEXT,
        password=_TEXT,
        phone=_TEXT,
        name=_record(firstname=_TEXT, lastname=_TEXT),
        address=_record(
            city=_TEXT,
            street=_TEXT,
            number=_LONG,
            zipcode=_TEXT,
            geolocation=_record(lat=_TEXT, long=_TEXT),
        ),
    ),
    "shop_json_lines": _record(
        line_id=_LONG, feed=_TEXT, object_name=_TEXT, line=_TEXT
    ),
}

# JSON keys are case-sensitive, and the shop uses camelCase for `userId` and `productId`.
CART_JSON_SCHEMA = _record(
    id=_LONG,
    userId=_LONG,
    date=_TEXT,
    products=ArrayType(_record(productId=_LONG, quantity=_LONG)),
)


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract from `<data_dir>/<name>.parquet` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class RetailFiles:
    """Paths of the retail CSV exports. See `read_csv` for `multiline` and `missing`.

    Row labels are integers that define an export's row order; ties are broken by file path.
    Timestamps are ISO strings, unless `time_format` gives a Spark datetime pattern for UTC times.
    """

    customers: str
    products: str
    transactions: str
    multiline: bool = True
    missing: tuple[str, ...] = ()
    time_format: str | None = None


@dataclass(frozen=True)
class ShopFiles:
    """Paths of the shop's newline-delimited JSON exports.

    With `detect_schema`, an extra schema inference pass finds new fields, which are kept in the
    nested and clean tables. Dates are ISO strings, unless `time_format` gives a datetime pattern.
    """

    products: str
    carts: str
    users: str
    detect_schema: bool = False
    time_format: str | None = None


@dataclass(frozen=True)
class RetailExtracts:
    """The retail extracts as DataFrames, with their source column names."""

    customers: DataFrame
    products: DataFrame
    transactions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RetailExtracts":
        """Read the retail extracts from Parquet."""
        names = ("retail_customers", "retail_products", "retail_transactions")
        return cls(*(read_extract(spark, data_dir, name) for name in names))


@dataclass(frozen=True)
class ShopExtracts:
    """The shop extracts as DataFrames, before flattening."""

    products: DataFrame
    carts: DataFrame
    users: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "ShopExtracts":
        """Read the shop extracts from Parquet."""
        names = ("shop_products", "shop_carts", "shop_users")
        return cls(*(read_extract(spark, data_dir, name) for name in names))
