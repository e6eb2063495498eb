"""Small retail and shop datasets with hand-computed expected results. All people are fictional."""

import json
from pathlib import Path

from starloom.sources.extracts import RetailFiles, ShopFiles

CUSTOMERS_CSV = """\
,CustomerID,FirstName,LastName,Email,Phone,Address,City,Country,Age,Gender
0,C1,Ana,Reis,ana@example.com,0101,"1 Rua Alta, 2B",Porto,Portugal,34,F
1,C2,Bo,Hale,bo@example.com,0102,2 Elm St,London,UK,41.0,M
2,C3,Cy,Moss,cy@example.com,0103,3 Oak St,London,Canada,29,X
3,C1,Ana,Reis,ana2@example.com,0101,9 Rua Nova,Porto,Portugal,34,F
4,C4,Di,Lund,di@example.com,0104,4 Fir St,,,52,F
"""
PRODUCTS_CSV = """\
,ProductID,ProductName,Category,Price
0,P1,Kettle,Home,20.0
1,P2,Lamp,Home,7.5
2,P1,Kettle,Home,25.0
3,P2,Lamp XL,Home,9.0
"""
TRANSACTION_HEADER = ",TransactionID,CustomerID,ProductID,Timestamp,Quantity"
TRANSACTIONS_CSV = f"""\
{TRANSACTION_HEADER}
0,X1,C1,P1,2024-01-06 10:00:00,2
1,X2,C2,P2,2024-01-06 18:30:00,4
2,X3,C3,P9,2024-06-30 23:59:59,1
3,X4,C9,P1,2024-07-01 00:00:00,3
4,X1,C1,P2,2024-01-06 10:00:00,5
"""


def write_retail_files(
    output_dir: Path,
    customers: str = CUSTOMERS_CSV,
    products: str = PRODUCTS_CSV,
    transactions: str = TRANSACTIONS_CSV,
) -> RetailFiles:
    contents = {
        "customers.csv": customers,
        "products.csv": products,
        "sales.csv": transactions,
    }
    return RetailFiles(*_write_files(output_dir, contents))


def write_shop_files(output_dir: Path) -> ShopFiles:
    products = [
        _make_product(1, "Kettle", 20.0, "steel", 4.5, 120),
        _make_product(2, "Lamp", 7.5, "brass", 3.0, 8),
        _make_product(3, "Rug", 50.0, None, None, 0),
    ]
    carts = [
        _make_cart(1, 1, "2020-03-02", (1, 2), (1, 2), (1, 3), (2, 4)),
        _make_cart(2, 9, "2020-01-02", (2, 1)),
        _make_cart(3, 1, "2020-04-01", (99, 1)),
        _make_cart(4, 2, "2020-05-01"),
        _make_cart(0, 1, "2020-02-01", (2, 6)),
    ]
    users = [
        _make_user(1, "mary-jane", "o'neil", "porto", "3rd AVE", "41.15"),
        _make_user(2, "bo", "hale", "leeds", "elm st", "bad"),
    ]
    feeds = {"products.json": products, "carts.json": carts, "users.json": users}
    contents = {
        name: "\n".join(map(json.dumps, records)) for name, records in feeds.items()
    }
    return ShopFiles(*_write_files(output_dir, contents))


def _make_product(product_id, title, price, description, rate, count) -> dict:
    rating = {"rate": rate, "count": count}
    return dict(
        id=product_id, title=title, price=price, description=description, rating=rating
    )


def _make_cart(cart_id, user_id, cart_date, *items) -> dict:
    products = [
        {"productId": product_id, "quantity": quantity}
        for product_id, quantity in items
    ]
    return dict(
        id=cart_id, userId=user_id, date=f"{cart_date}T00:00:00.000Z", products=products
    )


def _make_user(user_id, first_name, last_name, city, street, latitude) -> dict:
    return dict(
        id=user_id,
        password=f"made-up-secret-{user_id}",
        phone=f"555-010{user_id}",
        name=dict(firstname=first_name, lastname=last_name),
        address=dict(
            city=city, street=street, geolocation=dict(lat=latitude, long="-1.55")
        ),
    )


def _write_files(output_dir: Path, contents: dict[str, str]) -> list[str]:
    output_dir.mkdir(exist_ok=True)
    for name, text in contents.items():
        (output_dir / name).write_text(text)
    return [str(output_dir / name) for name in contents]
