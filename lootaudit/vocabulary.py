"""Category labels as the game stores them, and the labels our reports emit.

Input values are matched exactly: a padded, re-cased, English or decomposed
(NFD) variant of a label is a different value and matches nothing.
"""

# product_type values: random-item purchase and fixed-item purchase.
PRODUCT_RANDOM = "확률형"
PRODUCT_FIXED = "확정형"
PRODUCT_TYPES = (PRODUCT_FIXED, PRODUCT_RANDOM)

# banner_type values: permanent banner and limited-time banner.
BANNER_PERMANENT = "상시"
BANNER_LIMITED = "한정"
BANNER_TYPES = (BANNER_PERMANENT, BANNER_LIMITED)

# item_grade of the top (legendary) grade; the only grade the analyses name.
GRADE_LEGENDARY = "전설"

# onboarding event_type values: sign-up, tutorial completed, first payment.
EVENT_SIGNUP = "가입"
EVENT_TUTORIAL = "튜토리얼완료"
EVENT_FIRST_PAYMENT = "첫결제"

# Output labels.
SUSPECT = "suspect"
NORMAL = "normal"
NO_LINK = "none"
PAYER = "payer"
NON_PAYER = "non_payer"
STAGE_EARLY = "1_early"
STAGE_NEAR = "2_near_pity"
STAGE_GUARANTEED = "3_guaranteed"

# Analysis period, half open: [PERIOD_START, PERIOD_END).
PERIOD_START = "2025-01-01"
PERIOD_END = "2025-07-01"

# A device shared by this many distinct accounts marks them all suspect.
SHARED_DEVICE_MIN_ACCOUNTS = 6
