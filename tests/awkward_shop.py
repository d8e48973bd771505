"""A small random shop dataset, far dirtier than production data. All values are synthetic, including malformed strings.

Keys are skewed: one order, user, SKU and device each account for about a third of their rows. Resent IDs carry changed
values, amounts can be negative, arrival times are not monotonic in seq, and many timestamps fall exactly on a time
boundary used by one of the jobs.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import cache

from tillstream.sources.schemas import SHOP_TABLES

HOT_TIMESTAMPS = [
    datetime(2024, month, day, tzinfo=UTC)
    for month, day in ((2, 19), (2, 26), (2, 29), (3, 1), (3, 2), (3, 4))
]

_TIME_OFFSETS_SECONDS = (
    0,
    0,
    0,
    0.001,
    1,
    2,
    3,
    4.999,
    5,
    40,
    -1,
    -40,
    100,
    -100,
    100.001,
    -100.001,
    1800,
    1800.001,
    40_000,
    -90_000,
)
_INVALID_TIMESTAMPS = (
    None,
    "",
    "0000-00-00 00:00:00",
    "2024-02-30 10:15:00",
    "2024-3-1 1:00:00",
    "2024-03-01 10:00:00\n",
)
_NAMES = (
    None,
    "",
    "a:b",
    "Desk Lamp",
    " 台灯  LAMP ",
    "Bench Clamp",
    "🎁 lamp",
    'two\n"lines" \\',
    "手机 金色",
    "lamp " * 400,
)
_BIRTHDAYS = (
    None,
    "",
    "1995-02-30",
    "2030-01-01",
    "2004-03-06",
    "2004-06-01",
    "1993-03-09",
    "1993-09-01",
    "1970-1-1",
)
_MALFORMED_BODIES = (
    None,
    "",
    "null",
    "[]",
    '[{"table":"sku_info"}]',
    "timed out",
    '{"table":"sku_info"',
    '{"start":{}} x',
    "{'a':1}",
)


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.07 else value

    def key(self, max_id: int) -> int:
        """Return a skewed ID from 1 to ``max_id``; the hot key 1 is drawn a third of the time."""
        return 1 if self.random() < 1 / 3 else self.randint(2, max_id)

    def money(self) -> Decimal:
        return Decimal(
            self.choice(
                (
                    "0.00",
                    "0.01",
                    "10.00",
                    "10.00",
                    "10.00",
                    "-10.00",
                    "33.33",
                    "1234567890.05",
                )
            )
        )

    def moment(self) -> datetime:
        return self.near(self.choice(HOT_TIMESTAMPS))

    def near(self, timestamp: datetime) -> datetime:
        return timestamp + timedelta(seconds=self.choice(_TIME_OFFSETS_SECONDS))

    def time_text(self, timestamp: datetime) -> str | None:
        return (
            self.choice(_INVALID_TIMESTAMPS)
            if self.random() < 0.1
            else f"{self.near(timestamp):%Y-%m-%d %H:%M:%S}"
        )

    def numbered(self, rows: list[dict]) -> list[dict]:
        """Assign each row a random shard and a seq that mostly follows arrival order, then shuffle the rows."""
        rows = sorted(
            rows,
            key=lambda row: (
                row["arrived_at"]
                if self.random() < 0.9
                else self.near(row["arrived_at"])
            ),
        )
        rows = [
            {**row, "seq": 10 * position, "shard": self.randrange(4)}
            for position, row in enumerate(rows, 1)
        ]
        return self.sample(rows, len(rows))


@cache
def awkward_feeds(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all twelve feeds, keyed by feed name."""
    rng = _RandomDataGenerator(seed)
    tables = {**_generate_dimensions(rng), **_generate_order_feeds(rng)}
    starts = rng.numbered([_generate_app_start(rng) for _ in range(300)])
    logs = rng.numbered(
        [
            _generate_app_log(rng, start)
            for start in starts
            for _ in range(rng.randint(1, 2))
        ]
    )
    user_by_order = {order["id"]: order["user_id"] for order in tables["order_info"]}
    carts = [
        {**line, "user_id": user_by_order.get(line["order_id"])}
        for line in tables["order_detail"][::4]
    ]
    return {
        **{name: rng.numbered(rows) for name, rows in tables.items()},
        "start_log": starts + rng.choices(starts, k=40),
        "app_log": logs + rng.choices(logs, k=40),
        "cdc_object_feed": rng.numbered(
            [
                _generate_single_row_change(rng, name, row)
                for name, rows in {**tables, "cart_entry": carts}.items()
                for row in rows
            ]
        ),
        "cdc_array_feed": rng.numbered(
            [
                _generate_multi_row_change(rng, name, rows)
                for name, rows in tables.items()
                for _ in rows[::2]
            ]
        ),
    }


def _generate_dimensions(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_versions(
        num_rows: int, key_column: str, max_id: int, **column_generators
    ) -> list[dict]:
        return [
            {
                "arrived_at": rng.moment(),
                key_column: rng.key(max_id),
                **{
                    name: rng.maybe(generate())
                    for name, generate in column_generators.items()
                },
            }
            for _ in range(num_rows)
        ]

    def random_name():
        return rng.choice(_NAMES)

    def random_foreign_key():
        return rng.randint(1, 9)

    return {
        "base_province": generate_versions(
            12,
            "id",
            6,
            name=random_name,
            area_code=random_name,
            iso_code=random_name,
            iso_3166_2=random_name,
        ),
        "base_trademark": generate_versions(25, "tm_id", 8, tm_name=random_name),
        "base_category3": generate_versions(
            20, "id", 8, name=random_name, category2_id=random_foreign_key
        ),
        "spu_info": generate_versions(20, "id", 8, spu_name=random_name),
        "user_info": generate_versions(
            130,
            "id",
            25,
            user_level=lambda: rng.choice("12"),
            birthday=lambda: rng.choice(_BIRTHDAYS),
            gender=lambda: rng.choice(("M", "M", "F", "m", "")),
        ),
        "sku_info": generate_versions(
            130,
            "id",
            22,
            spu_id=random_foreign_key,
            price=rng.money,
            sku_name=random_name,
            tm_id=random_foreign_key,
            category3_id=random_foreign_key,
        ),
    }


def _generate_order_feeds(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    order_times = {order_id: rng.moment() for order_id in range(1, 131)} | {
        1: HOT_TIMESTAMPS[3] + timedelta(hours=5)
    }

    def generate_order_line(line_id: int) -> dict:
        order_id = rng.key(len(order_times))
        return {
            "arrived_at": rng.near(order_times[order_id]),
            "id": line_id,
            "order_id": rng.maybe(order_id),
            "sku_id": rng.maybe(
                rng.choice((rng.key(25), rng.key(25), rng.key(25), -rng.key(200)))
            ),
            "order_price": rng.maybe(rng.money()),
            "sku_num": rng.maybe(rng.choice((0, 1, 1, 1, 3))),
            "sku_name": rng.choice(_NAMES),
            "create_time": rng.time_text(order_times[order_id]),
        }

    lines = [
        generate_order_line(line_id)
        for line_id in [*range(400), *rng.choices(range(400), k=50)]
    ]

    def generate_order(order_id: int) -> dict:
        gross = sum(
            (row["sku_num"] or 0) * (row["order_price"] or 0)
            for row in lines
            if row["order_id"] == order_id
        )
        original_total = Decimal(rng.choice((gross, gross, gross, 0, 30, -20)))
        discount = rng.choice(
            (Decimal(0), Decimal(0), Decimal("0.01"), Decimal("5.55"))
        )
        return {
            "arrived_at": (
                order_times[order_id]
                if rng.random() < 0.7
                else rng.near(order_times[order_id])
            ),
            "id": order_id,
            "province_id": rng.maybe(rng.randint(2, 8)),
            "order_status": rng.maybe(
                rng.choice(("UNPAID", "PAID", "SHIPPED", "DONE"))
            ),
            "user_id": rng.maybe(rng.key(30)),
            "final_total_amount": rng.maybe(original_total - discount),
            "benefit_reduce_amount": rng.maybe(discount),
            "original_total_amount": rng.maybe(original_total),
            "feight_fee": rng.maybe(Decimal(rng.choice((0, 0, 6)))),
            "expire_time": rng.time_text(order_times[order_id]),
            "create_time": rng.time_text(order_times[order_id]),
        }

    orders = [
        generate_order(order_id)
        for order_id in [*range(1, 121), *rng.choices(range(1, 121), k=50)]
    ]
    return {"order_info": orders, "order_detail": lines}


def _generate_app_start(rng: _RandomDataGenerator) -> dict:
    event_time = rng.moment()
    common = {
        "mid": rng.maybe(rng.choice((f"d{rng.key(40)}",) * 8 + ("", "D1", "d1 "))),
        "uid": rng.maybe(rng.choice((str(rng.key(70)),) * 8 + ("", "01"))),
        **{
            name: rng.maybe(rng.choice(("a", "A", "a "))) for name in ("ar", "ch", "vc")
        },
    }
    device_ts_ms = rng.choice(
        (round(event_time.timestamp() * 1000),) * 12 + (None, 5, -1)
    )
    return {
        "arrived_at": rng.near(event_time),
        "common": rng.maybe(common),
        "start": {"entry": "icon", "load_ms": 1},
        "ts": device_ts_ms,
    }


def _generate_app_log(rng: _RandomDataGenerator, start: dict) -> dict:
    page_view = {
        "page": {"start": 1, "name": ("product", "cart", "")[start["seq"] % 3]}
    }
    edge_case_starts = (
        {"start": {}, "err": {"code": 1}},
        {"start": None, "err": None, **page_view},
        {"start": 0},
    )
    payload = rng.choice(
        ({"start": start["start"]},) * 3 + (*edge_case_starts, page_view)
    )
    record = {
        "common": start["common"],
        **payload,
        "ts": rng.choice((start["ts"],) * 6 + (str(start["ts"]), "soon", 1.5)),
    }
    if rng.random() < 0.05:
        record["common"] = rng.choice(({"mid": 7}, "start", []))
    return _generate_raw_message(rng, rng.near(start["arrived_at"]), record)


def _generate_row_image(rng: _RandomDataGenerator, row: dict, quote_all: bool) -> dict:
    def encode_value(value):
        if not isinstance(value, int | Decimal):
            return value
        if rng.random() < 0.02:
            return rng.choice(("n/a", "12,50", "", "1.005", "9" * 20))
        return str(value) if quote_all or rng.random() < 0.2 else json.loads(str(value))

    return {
        name: encode_value(value)
        for name, value in row.items()
        if name != "arrived_at" and rng.random() < 0.98
    }


def _random_table_name(rng: _RandomDataGenerator, name: str):
    return rng.choice(
        (name,) * 40 + (name.upper(), None, 5, "", "cart/entry", "购物车", *SHOP_TABLES)
    )


def _generate_single_row_change(
    rng: _RandomDataGenerator, name: str, row: dict
) -> dict:
    cdc_event = {
        "old": rng.choice((None, {"id": 1}, {"data": {"id": 2}})),
        "table": _random_table_name(rng, name),
        "type": rng.choice(
            ("insert",) * 20
            + (
                "update",
                "update",
                "delete",
                "DELETE",
                "bootstrap-insert",
                "bootstrap-start",
                None,
            )
        ),
        "ts": rng.maybe(int(rng.near(row["arrived_at"]).timestamp())),
        "data": rng.choice(
            (_generate_row_image(rng, row, quote_all=False),) * 40
            + ({}, None, [], "{}", {"id": 3, "tags": {"a.b": [1]}})
        ),
    }
    return _generate_raw_message(rng, row["arrived_at"], cdc_event)


def _generate_multi_row_change(
    rng: _RandomDataGenerator, name: str, rows: list[dict]
) -> dict:
    images = [
        _generate_row_image(rng, row, quote_all=True)
        for row in rng.choices(rows, k=rng.randint(0, 4))
    ]
    cdc_event = {
        "data": rng.choice(
            (images,) * 12 + (images * 2, [*images, {}, None, 5], None, {"id": "1"})
        ),
        "table": _random_table_name(rng, name),
        "type": rng.choice(("INSERT", "INSERT", "UPDATE", "Delete", "ALTER", None)),
        "ts": rng.maybe(int(rng.moment().timestamp() * 1000)),
    }
    return _generate_raw_message(rng, rng.moment(), cdc_event)


def _generate_raw_message(
    rng: _RandomDataGenerator, arrived_at: datetime, record: dict
) -> dict:
    body = json.dumps(
        record, ensure_ascii=rng.random() < 0.5, indent=rng.choice((None, None, 1))
    )
    return {
        "arrived_at": arrived_at,
        "body": rng.choice(_MALFORMED_BODIES) if rng.random() < 0.05 else body,
    }
