"""Housing-market domain constants shared by all jobs."""

# The city that is modelled. Other cities are only used in comparisons.
MAIN_CITY = "bj"

# Building age is relative to a fixed year so that features don't drift between training runs.
AGE_REF_YEAR = 2024

# Placeholder values for "unknown" and "other".
UNKNOWN = "未知"
OTHER = "其他"

# Fallback category for rare and unseen values of a model's categorical features.
RARE_CATEGORY = "__other__"

# Administrative districts of the main city.
MAIN_CITY_DISTRICTS = (
    "东城",
    "西城",
    "朝阳",
    "海淀",
    "丰台",
    "石景山",
    "门头沟",
    "房山",
    "通州",
    "顺义",
    "昌平",
    "大兴",
    "怀柔",
    "平谷",
    "密云",
    "延庆",
    "亦庄",
)

# Floor position categories, ordered from basement to top floor.
FLOOR_POSITIONS = ("地下室", "底层", "低楼层", "中楼层", "高楼层", "顶层")

# Maps each orientation flag column to its compass direction.
DIRECTION_COLUMNS = {
    "dir_south": "南",
    "dir_north": "北",
    "dir_east": "东",
    "dir_west": "西",
}

# Renovation levels: high-end, basic and unfinished.
RENOVATIONS = ("精装", "简装", "毛坯")

# Total prices are quoted in 万, units of ten thousand yuan.
YUAN_PER_WAN = 10_000
