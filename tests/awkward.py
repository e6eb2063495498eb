"""Small extracts sampled from low-cardinality pools, so nulls, duplicates and key collisions are common.

All names, contact details, passwords and malformed lines are synthetic test data.
"""

import random
from datetime import datetime

NAN = float("nan")

_IDS = (None, "", "A", "a", "A ", "B", "C", "D", "007")
_UNKNOWN_IDS = ("late", "later", "never")
_NAMES = (
    None,
    "NA",
    "",
    "o'neil",
    "O'NEIL",
    "mary-jane",
    "éva",
    "e\u0301va",
    "иван",
    "pw-1",
)
_TEXTS = (
    None,
    "NA",
    "",
    " ",
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "0123",
    "🙂",
    "\uff5e",
)
_CITIES = (None, "NA", "London", "london", "Porto", "")
_COUNTRIES = (None, "UK", "Canada", "NA")
_CATEGORIES = (None, "NA", "Home", "home", "Toys")
_EMAILS = (
    None,
    None,
    "",
    " X@Y.example",
    "x@y.example",
    *(f"{n}@pw-1.example" for n in range(30)),
)
_PHONES = (None, None, "", "none", "(01) 23", "0123", *(f"555-{n}" for n in range(30)))
_PRICES = (None, NAN, 0.0, 1.5, 20.25, -3.0)
_QUANTITIES = (None, 0, 1, 1, 2, -1, 40)
_NUMBERS = (None, 0, 0, -1, 1, 1, 2, 3, 4, 5, 6)
_TIMES = (
    None,
    "2023-01-31",
    "2023-01-31 00:00:00",
    "2023-02-04T10:00:00",
    "2023-12-31T23:30:00-01:00",
    "2024-01-01T00:30:00Z",
    "2024-02-29 12:00:00.250",
    "2024-03-01T01:00:00+05:30",
    "2024-06-30 23:59:59",
    "2024-07-01 00:00:00",
)
_CHANGE_TIMES = (
    datetime(2023, 1, 31),
    datetime(2024, 1, 1, 0, 30),
    datetime(2024, 5, 1),
)

_CSV_HEADERS = (
    ",TransactionID,CustomerID,ProductID,Timestamp,Quantity",
    '"","Quantity","Timestamp","ProductID","TransactionID"',
    ",TransactionID,Note,TransactionID,quantity,Gift,CustomerID",
    ',"Transaction"ID',
    "",
    None,
)
_CSV_VALUES = {
    "TransactionID": ("T1", "T2", '"T3"', "N1", "N2", "N3", "N4", "NA", ""),
    "CustomerID": ("A", "A ", '"B"', "late", '"N/A"'),
    "ProductID": ("A", "C", "007", "never", ""),
    "Timestamp": ("2025-01-02 03:04:05", "2024-06-30 23:59:59") * 3
    + ("", "2025-02-30 00:00:00", "2025-01-02T03:04:05", "2025-01-02 24:00:00"),
    "Quantity": (
        "1",
        "-2",
        "+3",
        "2.0",
        "1e1",
        "NA",
        "2.5",
        " 2",
        "two",
        "9223372036854775808",
    ),
    "Gift": ("true", "FALSE", ""),
    "quantity": ("1", "2.5"),
}
_CSV_NOTES = ('"a, b"', '"say ""hi"""', '""', "x", "7", 'a"b', '"open')

_JSON_NUMBERS = (
    "1",
    "2",
    "3",
    "7",
    "8",
    "3.0",
    '"4"',
    '" 5 "',
    "2.5",
    '"two"',
    "null",
    "true",
)
_JSON_TEXTS = (
    '"ann"',
    '"o\'neil"',
    '"\\u00e9"',
    '""',
    "null",
    "12",
    "3.0",
    "false",
    "[1,2]",
)
_JSON_DATES = (
    '"2025-01-01"',
    '"2025-01-31T23:00:00-02:00"',
    '"2025-02-30"',
    '"soon"',
    "5",
    "null",
)
_INVALID_JSON_LINES = (
    None,
    "",
    " \t",
    "null",
    "[1]",
    '"x"',
    "{",
    "{} {}",
    '{"a":1,"a":2}',
    "{}",
    "oops",
)

_TRANSACTION_HEADER = _CSV_HEADERS[0]
_PRODUCT_HEADER = ",ProductID,ProductName,Category,Price"
CSV_DELIVERIES = (
    (
        "products",
        f'{_PRODUCT_HEADER}\n0,A,TV 32",N/A,2\n\n0,late,"",a\rb,.5\n,late,"x""y\\",,1e1',
    ),
    (
        "products",
        '\ufeff"price",PRICE,category,productname,productid\r\nz,3,"a\r\n,",B,late\r\n',
    ),
    (
        "customers",
        "\n,CustomerID,FirstName,LastName,Email,Phone,Address,City,Country,Age,Gender\n"
        '0,A,New,Name,,01,"1 Elm\n\nSt",Leeds,UK,2.0,\n'
        "1,late,,,,,,Oslo,Norway,NA,F\n2,,New,,,,,York,,,\n",
    ),
    (
        "transactions",
        f"{_TRANSACTION_HEADER}\n0,T1,A,A,,9\n1,N1,late,late,2025-01-01T00:30:00+01:00,2",
    ),
    (
        "transactions",
        f"{_TRANSACTION_HEADER}\n0,N1,A,A,,1\n1,N2,A,A,2023-01-31,\n2,,,,,\n3,N3,never,,,1\n",
    ),
    ("transactions", _TRANSACTION_HEADER),
    ("transactions", None),
    ("transactions", ""),
    ("Products", _PRODUCT_HEADER),
    ("products", f"{_PRODUCT_HEADER},price\n0,A"),
    ("products", ",ProductID,Price\n0,A,1"),
    ("products", f'{_PRODUCT_HEADER}\n0,A,a,b,cheap\n1,A,"open,b,1\n'),
    ("products", f'{_PRODUCT_HEADER}\n0,A,"a"b,c,1\n'),
    ("transactions", f"{_TRANSACTION_HEADER}\n0,N4,A,A,,1,\n"),
    ("transactions", f"{_TRANSACTION_HEADER}\n0,N5,A,A,2025-02-30,1\n"),
    ("transactions", f"{_TRANSACTION_HEADER}\n0,N6,A,A,,1\n1,N7,A,A,,2.5\n"),
)


def make_edge_case_extracts(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every extract, keyed by extract name."""
    rng = random.Random(seed)
    pick = rng.choice

    def with_row_ids(rows: list[tuple]) -> list[tuple]:
        return [
            (row_id, *row)
            for row_id, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
        ]

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 5)

    def make_updates(rows: list[tuple]) -> list[tuple]:
        return with_duplicates(
            with_row_ids([(pick(_CHANGE_TIMES), *row) for row in with_duplicates(rows)])
        )

    def make_customer(ids: tuple) -> tuple:
        names = (pick(_NAMES[:4]), pick(_NAMES[:2]))
        address = (pick(_TEXTS), pick(_CITIES), pick(_COUNTRIES))
        demographics = (pick((None, -1, 0, 34, 999)), pick((None, "F", "M")))
        return (
            pick(ids),
            *names,
            pick(_EMAILS),
            pick(_PHONES),
            *address,
            *demographics,
        )

    def make_product(ids: tuple) -> tuple:
        return (pick(ids), pick(_NAMES[:4]), pick(_CATEGORIES), pick(_PRICES))

    def make_transaction() -> tuple:
        transaction_id = pick(
            (None, "T1", f"T{rng.randrange(200)}", f"T{rng.randrange(200)}")
        )
        ids = _IDS + _UNKNOWN_IDS
        return (transaction_id, pick(ids), pick(ids), pick(_TIMES), pick(_QUANTITIES))

    def maybe_null(value):
        return None if rng.random() < 0.15 else value

    def make_shop_product() -> tuple:
        rating = maybe_null((pick(_PRICES), pick(_QUANTITIES)))
        text_fields = (pick(_TEXTS), pick(_CATEGORIES), pick(_TEXTS[:3]))
        return (
            pick(_NUMBERS + (20, 21)),
            pick(_NAMES[:4]),
            pick(_PRICES),
            *text_fields,
            rating,
        )

    def make_shop_user() -> tuple:
        coordinates = (None, "", "0", " 1.5 ", "-1e1", "NaN", "1,5", "1d", ".5")
        location = maybe_null((pick(coordinates), pick(coordinates)))
        address = maybe_null(
            (pick(_CITIES), pick(_NAMES), pick(_NUMBERS), pick(_TEXTS), location)
        )
        account = (
            pick(_EMAILS),
            pick(_NAMES),
            pick((None, "", "PW-1", "na")),
            pick(_PHONES),
        )
        return (
            pick(_NUMBERS + (20, 21)),
            *account,
            maybe_null((pick(_NAMES), pick(_NAMES))),
            address,
        )

    def make_cart() -> tuple:
        n_items = rng.randrange(4)
        items = [
            maybe_null((pick(_NUMBERS + (99,)), pick(_QUANTITIES)))
            for _ in range(n_items)
        ]
        cart_id = pick((pick(_NUMBERS), rng.randrange(10, 90), rng.randrange(10, 90)))
        return (cart_id, pick(_NUMBERS + (98, 99)), pick(_TIMES), maybe_null(items))

    def make_csv_line(header: str | None) -> str | None:
        columns = (header or "x").replace('"', "").split(",")
        line = ",".join(
            pick(_CSV_VALUES.get(name, _CSV_NOTES)) if name else "1" for name in columns
        )
        return pick((line,) * 12 + (line + ",", line[:-3], header, "", None))

    def make_json_object(**values: tuple | str) -> str:
        keys = [
            key for key in rng.sample(list(values), len(values)) if rng.random() < 0.9
        ]
        sampled_values = {
            key: pick(v) if isinstance(v, tuple) else v for key, v in values.items()
        }
        return "{" + ",".join(f'"{key}":{sampled_values[key]}' for key in keys) + "}"

    def make_json_line(feed: str) -> str | None:
        numbers = _JSON_NUMBERS
        texts = _JSON_TEXTS
        flags = ("true", "false", '"true"', "1")
        if rng.random() < 0.2:
            return pick(_INVALID_JSON_LINES)
        if feed == "products":
            rating = (make_json_object(rate=numbers, count=numbers), "4")
            schema_fields = dict(
                id=numbers, title=texts, price=numbers, description=texts, rating=rating
            )
            return make_json_object(
                **schema_fields, brand=texts, weight=numbers, discontinued=flags, ID="1"
            )
        if feed == "users":
            location = make_json_object(lat=numbers, long=texts)
            address = make_json_object(
                street=texts, number=numbers, zipcode=texts, geolocation=location
            )
            name = (make_json_object(firstname=texts, lastname=texts), '"ann"')
            schema_fields = dict(id=numbers, password=texts, name=name, address=address)
            return make_json_object(**schema_fields, newsletter=flags)
        items = [
            make_json_object(productId=numbers, quantity=numbers)
            for _ in range(rng.randrange(4))
        ]
        products = (
            "[" + ",".join(items + pick(([], items[:1], ["null", "3"]))) + "]",
        ) * 5
        return make_json_object(
            id=numbers, userId=numbers, date=_JSON_DATES, products=products + ("7",)
        )

    customers = with_duplicates([make_customer(_IDS) for _ in range(25)])
    csv_lines = [
        (f"file{i}.csv", line)
        for i, header in enumerate(_CSV_HEADERS)
        for line in (
            header,
            *(make_csv_line(header) for _ in range(40 if i < 3 else 4)),
        )
    ]
    csv_lines.append(("only_header.csv", _CSV_HEADERS[0]))
    feeds = [
        pick(("products", "users", "carts", "carts", "carts", "Carts"))
        for _ in range(240)
    ]
    return {
        "retail_customers": with_row_ids(customers),
        "retail_products": with_row_ids(
            with_duplicates([make_product(_IDS) for _ in range(20)])
        ),
        "retail_transactions": with_row_ids(
            with_duplicates([make_transaction() for _ in range(250)])
        ),
        "retail_customer_updates": make_updates(
            customers[:8] + [make_customer(_IDS + _UNKNOWN_IDS[:2]) for _ in range(30)]
        ),
        "retail_product_updates": make_updates(
            [make_product(_IDS + _UNKNOWN_IDS[:2]) for _ in range(30)]
        ),
        "retail_drop_lines": [(3 * i, *line) for i, line in enumerate(csv_lines)][::-1],
        "shop_products": with_duplicates(
            [make_shop_product() for _ in range(16)] + [(0,), (None,)]
        ),
        "shop_users": with_duplicates(
            [make_shop_user() for _ in range(16)] + [(0,), (None,)]
        ),
        "shop_carts": with_duplicates(
            [make_cart() for _ in range(220)] + [(None, None, None, [(0, None)])]
        ),
        "shop_json_lines": with_row_ids(
            [(feed, pick("ab"), make_json_line(feed)) for feed in feeds]
        ),
        "retail_delivery_files": with_row_ids(
            [(feed, "a.csv", text) for feed, text in CSV_DELIVERIES]
        ),
    }
