"""Default vocabulary for Korean home appliance reviews. Every job accepts overrides."""

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)

# Positive sentiment words and stems.
POSITIVE_TERMS = (
    "좋아요",
    "좋습니다",
    "만족",
    "추천",
    "완벽",
    "훌륭",
    "최고",
    "편리",
    "깔끔",
    "조용",
    "강력",
    "빠르",
    "효과",
    "가성비",
    "괜찮",
    "기대이상",
    "예쁘",
    "디자인",
    "튼튼",
    "잘됩니",
    "잘돼",
    "잘 돼",
)

# Negative sentiment words and stems.
NEGATIVE_TERMS = (
    "불만",
    "최악",
    "별로",
    "실망",
    "후회",
    "불편",
    "고장",
    "소음",
    "시끄럽",
    "냄새",
    "약함",
    "느림",
    "환불",
    "반품",
    "비추",
    "문제",
    "오류",
    "작동안",
    "안됩니",
    "아쉽",
    "그냥저냥",
)

# Monitored issue terms, in report order: breakdown, after-sales service, refund, return, noise, defect, error.
ISSUE_TERMS = ("고장", "AS", "환불", "반품", "소음", "불량", "오류")
SPIKE_RATIO = 1.5

# A token is a sequence of two to five Hangul syllables, excluding stopwords (conjunctions and fillers).
TOKEN_PATTERN = "[가-힣]{2,5}"
STOPWORDS = ("그리고", "하지만", "그래서", "이게", "저도", "정말", "너무", "진짜")
MIN_KEYWORD_LENGTH = 2

# (search query, product category) pairs in priority order: air purifier, robot vacuum, dryer.
SEARCH_TARGETS = (
    ("공기청정기 후기", "공기청정기"),
    ("로봇청소기 후기", "로봇청소기"),
    ("의류건조기 후기", "건조기"),
)

# Brand ("blog") of the placeholder products that blog posts are assigned to.
BLOG_BRAND = "블로그"
