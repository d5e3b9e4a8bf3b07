"""Names and order of the model inputs. Models read features by position, so order matters."""

PAIR_KEYS = ("user_id", "business_id")
LOCATION_COLUMNS = ("state", "city")

MIN_STARS = 1.0
MAX_STARS = 5.0
EMBEDDING_SIZE = 50

# Photo labels that each get an indicator column.
PHOTO_LABELS = ("food", "drink", "outside", "inside", "menu")

# Compliment counts in a user profile, one per compliment type.
COMPLIMENT_COLUMNS = (
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
)

# Interaction model targets for a user-business pair: three review vote types and tip likes.
VOTE_COLUMNS = ("useful_review", "funny_review", "cool_review")
TARGETS = (*VOTE_COLUMNS, "likes")


def category_columns(size: int = EMBEDDING_SIZE) -> tuple[str, ...]:
    """Return the column names for a category embedding of the given size."""
    return tuple(f"category_{index}" for index in range(size))


# Numeric columns of the business and user feature tables.
PROFILE_NUMERIC_COLUMNS = ("stars", "review_count", "is_open", "latitude", "longitude")
CHECKIN_NUMERIC_COLUMNS = ("total_checkin", "avg_checkin")
BUSINESS_NUMERIC_COLUMNS = (
    *PROFILE_NUMERIC_COLUMNS,
    *CHECKIN_NUMERIC_COLUMNS,
    *PHOTO_LABELS,
)
USER_NUMERIC_COLUMNS = (
    "review_count",
    "average_stars",
    "num_friends",
    "num_elite",
    "useful_user",
    "funny_user",
    "cool_user",
    "fans",
    *COMPLIMENT_COLUMNS,
)


def _to_input_names(prefix: str, columns: tuple[str, ...]) -> tuple[str, ...]:
    """Return model input names, prefixing `review_count` because both feature tables have it."""
    return tuple(
        f"{prefix}_{name}" if name == "review_count" else name for name in columns
    )


CATEGORY_INPUTS = category_columns()
BUSINESS_INPUTS = (
    *_to_input_names("business", BUSINESS_NUMERIC_COLUMNS),
    *CATEGORY_INPUTS,
)
USER_INPUTS = _to_input_names("user", USER_NUMERIC_COLUMNS)

# The 81 inputs of the interaction model and the 85 inputs of the rating model.
PROFILE_INPUTS = (*BUSINESS_INPUTS, *USER_INPUTS)
RATING_INPUTS = (*TARGETS, *PROFILE_INPUTS)

# Names and sizes of the vector columns that hold the inputs between a join and a model.
PROFILE_VECTOR_SIZES = {
    "business_inputs": len(BUSINESS_INPUTS),
    "user_inputs": len(USER_INPUTS),
}
RATING_VECTOR_SIZES = {"interaction_inputs": len(TARGETS), **PROFILE_VECTOR_SIZES}

# The 31 inputs that can be computed without a model.
NON_CATEGORY_INPUTS = tuple(
    name for name in PROFILE_INPUTS if name not in CATEGORY_INPUTS
)

INPUT_GROUPS = {
    "interaction": TARGETS,
    "business": _to_input_names("business", PROFILE_NUMERIC_COLUMNS),
    "checkin": CHECKIN_NUMERIC_COLUMNS,
    "photo": PHOTO_LABELS,
    "category": CATEGORY_INPUTS,
    "user": USER_INPUTS,
}


def profile_inputs(embedding_size: int) -> tuple[str, ...]:
    """Return the profile input names for the given category embedding size."""
    numeric_inputs = _to_input_names("business", BUSINESS_NUMERIC_COLUMNS)
    return (*numeric_inputs, *category_columns(embedding_size), *USER_INPUTS)
