"""Generate a small edge-case archive with ties, boundary gaps, duplicate IDs and malformed messages.

All data is synthetic, including the malformed payloads. IDs are drawn from small pools and
timestamps from a coarse grid, so that each rule's edge cases occur many times.
"""

import json
import random

from tests.support import at, epoch_millis_at

_DAY_SECONDS = 86_400
# Bursts of traffic: around noon, across two midnights, and a week and a month later.
_BURST_OFFSETS = (
    -60,
    _DAY_SECONDS // 2 - 60,
    _DAY_SECONDS - 60,
    3 * _DAY_SECONDS // 2 - 60,
    7 * _DAY_SECONDS,
    30 * _DAY_SECONDS,
)

_ACCOUNTS = ["1", 1, "2", "3", "07", "7", "9", "10", "d1", "", None]
_DEVICES = ["d1", "d1", "d1", "d2", "D1", "d1 ", "10", "9", "设备"]
_ITEMS = ["1", "2", 2, "3", "9", "10", "", None]
_AMOUNTS = [
    "12.50",
    12.5,
    "-3",
    "0",
    "0.10",
    19999999.99,
    "999999999999.99",
    "1.234",
    "1,299.00",
    "n/a",
    "",
    None,
]
_NAMES = [
    "Smart Phone Pro",
    "smart  PHONE phone",
    "智能手机Pro",
    "Café 2-pack",
    "cafe",
    "手表",
    " ?! ",
    "",
    None,
]
_BIRTHDAYS = [
    "2004-03-17",
    "2004-03-18",
    "1994-01-01",
    "1960-05-05",
    "2030-01-01",
    "1990-02-30",
    "1990-2-3",
    "",
    None,
]
_INVALID_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-03-12 24:00:00",
    "2024-03-12",
    "",
    None,
]
_INVALID_TIMESTAMPS += [
    "0001-01-01 00:00:00",
    "1582-10-10 01:02:03",
    "9999-12-31 23:59:59",
]
# Synthetic examples of corrupted payloads.
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "[]",
    "42",
    "{}",
    "null",
    "plain text",
    '{"id":"1"} x',
    '[{"id":"1"}]',
    '{"id":"1",}',
]


def generate_edge_case_tables(seed=1):
    """Return row tuples for every input table, keyed by table name."""
    generator = _ShopDataGenerator(random.Random(seed))
    return {
        "startup_topic": generator.topic(generator.startup, 300),
        "event_topic": generator.topic(generator.event, 900),
        "order_topic": generator.topic(generator.order, 200),
        "detail_topic": generator.topic(generator.detail, 400),
        "user_topic": generator.topic(generator.user, 120),
        "cdc_entries": generator.change_log(250),
        "search_requests": generator.requests(80),
        "device_reviews": [
            (1, "d1", at(0), True),
            (2, "d2", at(30 * _DAY_SECONDS), False),
            (3, None, at(0), None),
        ],
        "provinces": [("1", "North"), ("2", "South"), ("3", "Idle")],
    }


class _ShopDataGenerator:
    def __init__(self, rng):
        self.chance = rng
        self.pick = rng.choice

    def moment(self):
        return (
            self.pick(_BURST_OFFSETS)
            + 3 * self.chance.randrange(50)
            + self.pick([0, 0, 0, 0, 1, 1e-6, -1e-6])
        )

    def topic(self, make_record, n):
        messages = []
        for _ in range(n):
            seconds = self.moment()
            resend = messages and self.chance.random() < 0.05
            messages.append(
                (
                    at(seconds),
                    (
                        self.pick(messages)[1]
                        if resend
                        else self.payload(make_record(seconds))
                    ),
                )
            )
        rows = [(msg_id, *message) for msg_id, message in enumerate(messages, -5)]
        return rows + self.chance.choices(rows, k=n // 10)

    def payload(self, record):
        fields = [field for field in record.items() if self.chance.random() > 0.02]
        fields += self.pick(
            [
                [],
                [],
                [("extra", {"id": "x", "mid": [1, "}"]})],
                [("flag", True), ("", 1.5)],
            ]
        )
        self.chance.shuffle(fields)
        if self.chance.random() < 0.1:
            fields.insert(0, (fields[-1][0], "overruled"))
        colon = self.pick([":", " : "])
        ensure_ascii = self.pick([True, False])
        text = ",".join(
            f'"{name}"{colon}{json.dumps(value, ensure_ascii=ensure_ascii)}'
            for name, value in fields
        )
        return self.pick(
            [f"{{{text}}}"] * 20
            + [f"\n {{{text}}} ", f"{{{text}", self.pick(_MALFORMED_PAYLOADS)]
        )

    def log(self, seconds):
        ts = epoch_millis_at(
            seconds
            - self.pick(
                [0] * 8 + [300, 1800, 1947, 3600, _DAY_SECONDS, 2 * _DAY_SECONDS]
            )
        )
        return {
            "mid": self.pick(_DEVICES),
            "uid": self.pick(_ACCOUNTS),
            "area": self.pick(["north", "south", ""]),
            "os": self.pick(["android", "Android", None]),
            "type": "log",
            "ts": self.pick(
                [ts] * 20
                + [str(ts)] * 20
                + [ts // 1000, 0, 9_999_999_999_999, -1, 1.5, "soon"]
            ),
        }

    def startup(self, seconds):
        device_id = self.pick([self.pick(_DEVICES), f"n{self.chance.randrange(40)}"])
        return self.log(seconds) | {
            "mid": device_id,
            "ch": self.pick(["store", "web", ""]),
            "vs": self.pick(["1", 2.0]),
        }

    def event(self, seconds):
        link_index = self.chance.randrange(30)
        linked_ids = {
            "mid": f"c{link_index}" if link_index else "d1",
            "uid": f"a{link_index + self.chance.randrange(2)}",
        }
        return self.log(seconds) | {
            **(linked_ids if self.chance.random() < 0.2 else {}),
            "evid": self.pick(
                ["coupon"] * 8
                + ["clickItem"] * 2
                + ["addCart"] * 3
                + ["Coupon", "clickitem", None]
            ),
            "itemid": self.pick(_ITEMS),
            "pgid": self.pick(["1", "2", "3", "10", ""]),
            "npgid": self.pick(["1", "2", "4", None]),
        }

    def id_near(self, seconds, ids_per_burst):
        """Return a random ID, usually from the ID range of the traffic burst nearest to ``seconds``."""
        nearest_burst = min(_BURST_OFFSETS, key=lambda start: abs(start - seconds))
        return _BURST_OFFSETS.index(
            self.pick([nearest_burst] * 40 + list(_BURST_OFFSETS))
        ) * ids_per_burst + self.chance.randrange(ids_per_burst)

    def order(self, seconds):
        order_id = self.id_near(seconds, 12)
        created_at = at(seconds - self.pick([0, 0, 0, 60, _DAY_SECONDS]))
        return {
            "id": self.pick([order_id, str(order_id)] * 10 + [""]),
            "user_id": self.pick(_ACCOUNTS),
            "province_id": self.pick(["1", "2", "01", None]),
            "order_status": self.pick(["1", "2", "3", ""]),
            "total_amount": self.pick(_AMOUNTS),
            "create_time": self.pick(
                [f"{created_at:%Y-%m-%d %H:%M:%S}"] * 50 + _INVALID_TIMESTAMPS
            ),
            "parent_order_id": self.pick(
                [order_id - 1] * 6 + [order_id, order_id + 2, None, 999]
            ),
            "order_comment": self.pick(['say "hi" \\ {bye}', "😀\n", ""]),
        }

    def detail(self, seconds):
        return {
            "id": self.pick([self.id_near(seconds, 60)] * 30 + [None]),
            "order_id": self.pick([self.id_near(seconds, 12)] * 30 + [999, None]),
            "sku_id": self.pick(_ITEMS),
            "sku_name": self.pick(_NAMES),
            "order_price": self.pick(_AMOUNTS + ["12.50"] * 12),
            "sku_num": self.pick([1] * 12 + ["2", "0", "999999999", "1.0", None]),
        }

    def user(self, seconds):
        return {
            "id": self.pick(_ACCOUNTS),
            "gender": self.pick(["M"] * 6 + ["F", "m", ""]),
            "user_level": self.pick(["1"] * 6 + [2, "10", None]),
            "birthday": self.pick(_BIRTHDAYS + _BIRTHDAYS[:1] * 6),
        }

    def image(self, record):
        columns = [
            (name, None if value is None else str(value))
            for name, value in record.items()
        ]
        extra_columns = self.pick(
            [[], [], [("id", "overruled")], [(None, "x")], [("gift", "1")]]
        )
        return self.pick([extra_columns + columns] * 15 + [[], None])

    def change_log(self, n):
        record_factories = {
            "order_info": self.order,
            "order_detail": self.detail,
            "user_info": self.user,
        }
        entries = []
        for entry_id in range(n):
            seconds, table = self.moment(), self.pick(
                [*record_factories] * 5 + ["order_info"] * 3 + ["ORDER_INFO", "", None]
            )
            event_type = self.pick(
                ["INSERT"] * 8 + ["UPDATE"] * 3 + ["DELETE", "ALTER", None]
            )
            make_record = record_factories.get(table, self.order)
            row_images = [
                (self.image(make_record(seconds)), self.image(make_record(seconds)))
                for _ in range(self.pick([0, 1, 1, 2, 6]))
            ]
            row_images = self.pick([row_images] * 20 + [None, [None, *row_images]])
            entries.append(
                (
                    entry_id,
                    at(seconds),
                    self.pick(["ROWDATA"] * 12 + ["HEARTBEAT"]),
                    table,
                    event_type,
                    row_images,
                )
            )
        return entries + self.chance.choices(entries, k=n // 10)

    def requests(self, n):
        days = ["2024-03-12", "2024-03-13"] * 5 + ["2024-3-12", "", None]
        keywords = ["phone", "PRO smart pro", "手机", "café", "?!", " ", "", None]
        pages = [1, 1, 1, 2, 3, 0, None, 2**31 - 1]
        page_sizes = [1, 3, 5, 5, 20, 0, None, 2**31 - 1]
        levels = [None, None, "", "1", "10"]
        return [
            (request_id, *map(self.pick, (days, keywords, levels, pages, page_sizes)))
            for request_id in range(n)
        ]
