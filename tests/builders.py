"""Small input tables built inside tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

POST_SCHEMA = "post_id bigint, receiver string, received_at timestamp, body string"
ENTRY_SCHEMA = ("log_pos bigint, log_file string, executed_at timestamp, database string, table_name string, "
                "entry_type string, event_type string, "
                "rows array<struct<before: array<struct<name: string, value: string>>, "
                "after: array<struct<name: string, value: string>>>>")
USER_SCHEMA = ("id bigint, login_name string, nick_name string, name string, phone_num string, email string, "
               "user_level string, birthday date, gender string, create_time timestamp, operate_time timestamp")


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def posts(spark, rows):
    """rows: (post_id, seconds after T0, body dict or raw text)."""
    data = [(pid, "recv-a", at(sec), body if isinstance(body, str) else json.dumps(body, ensure_ascii=False))
            for pid, sec, body in rows]
    return spark.createDataFrame(data, POST_SCHEMA)


def launch(mid, uid="1"):
    return {"logType": "startup", "mid": mid, "uid": uid, "os": "ios"}


def action(mid, uid, event, item=1):
    return {"logType": "event", "mid": mid, "uid": uid, "eventId": event, "pageId": 3, "nextPageId": 4,
            "itemId": item}


def image(**fields):
    return [{"name": k, "value": v} for k, v in fields.items()]


def entries(spark, rows):
    """rows: (log_pos, seconds after T0, table_name, [after images]) for shop_db INSERT entries."""
    data = [(pos, "binlog.000001", at(sec), "shop_db", table, "ROWDATA", "INSERT",
             [{"before": None, "after": img} for img in images]) for pos, sec, table, images in rows]
    return spark.createDataFrame(data, ENTRY_SCHEMA)


def order(oid, user_id="1", create_time="2024-01-01 00:00:00", **extra):
    return image(id=oid, consignee="张三", consignee_tel="13812345678", total_amount="10.00", order_status="1001",
                 user_id=user_id, create_time=create_time, province_id="1", **extra)


def line(lid, oid, sku_id="1", sku_name="小米 手机", price="5.00", num="2"):
    return image(id=lid, order_id=oid, sku_id=sku_id, sku_name=sku_name, order_price=price, sku_num=num)


def users(spark, rows):
    """rows: (id, gender, birthday date or None)."""
    data = [(uid, f"u{uid}", None, None, "0", "x@mail.invalid", "1", bday, gender, T0, None)
            for uid, gender, bday in rows]
    return spark.createDataFrame(data, USER_SCHEMA)
