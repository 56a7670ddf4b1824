"""Chinese headers for the localized report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Chinese header of each report column, per report, in column order.
# overall: total events, page views, unique visitors, purchases, units sold,
# merchandise value, purchase conversion rate; and so on for the other reports.
LOCALIZED_HEADERS: dict[str, list[tuple[str, str]]] = {
    "overall": [
        ("total_events", "总行为数"),
        ("pv", "浏览量"),
        ("uv", "独立用户数"),
        ("buy_events", "购买次数"),
        ("sales_volume", "销售件数"),
        ("gmv", "成交总额"),
        ("buy_conversion_rate", "购买转化率"),
    ],
    "daily": [
        ("event_date", "日期"),
        ("events", "行为总数"),
        ("pv", "浏览量"),
        ("uv", "独立用户数"),
        ("orders", "订单数"),
        ("gmv", "成交总额"),
    ],
    "category": [
        ("category", "商品类目"),
        ("pv", "浏览量"),
        ("uv", "独立用户数"),
        ("sales_volume", "销售件数"),
        ("gmv", "成交总额"),
    ],
    "province": [
        ("province", "省份"),
        ("uv", "独立用户数"),
        ("pv", "浏览量"),
        ("orders", "订单数"),
        ("gmv", "成交总额"),
    ],
    "hourly": [
        ("event_hour", "小时"),
        ("pv", "浏览量"),
        ("orders", "订单数"),
        ("gmv", "成交总额"),
    ],
    "top_items": [
        ("item_id", "商品编号"),
        ("category", "商品类目"),
        ("sales_volume", "销售件数"),
        ("gmv", "成交总额"),
    ],
    "behavior": [
        ("behavior_name", "行为名称"),
        ("behavior_count", "行为次数"),
    ],
}

# Export file name of each localized report: overall, daily, category,
# province, hourly statistics, top ten items by sales, behaviour type statistics.
LOCALIZED_FILE_NAMES: dict[str, str] = {
    "overall": "整体统计.csv",
    "daily": "每日统计.csv",
    "category": "类目统计.csv",
    "province": "省份统计.csv",
    "hourly": "小时统计.csv",
    "top_items": "商品销售额前十.csv",
    "behavior": "行为类型统计.csv",
}

# Chinese names of the raw log columns: event time, user id, item id, category,
# behaviour type, province, unit price, quantity.
LOG_COLUMN_HEADERS = {
    "event_time": "行为时间",
    "user_id": "用户编号",
    "item_id": "商品编号",
    "category": "商品类目",
    "behavior": "行为类型",
    "province": "省份",
    "price": "商品单价",
    "quantity": "商品数量",
}


def localize_headers(report: DataFrame, name: str) -> DataFrame:
    """Keep the localized columns of a report, renamed to their Chinese headers."""
    pairs = LOCALIZED_HEADERS[name]
    return report.select(*[report[c].alias(h) for c, h in pairs])
