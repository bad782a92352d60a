"""Definitions of the service's operational tables, its feeds and the star schema built from them."""

from soundmart.schema import (
    BIGINT,
    BOOLEAN,
    CLOCK,
    DATE,
    INT,
    MONEY,
    TEXT,
    TEXT_50,
    TEXT_255,
    TIMESTAMP,
    Domain,
    ForeignKey,
    Table,
)

# Operational tables

USERS = Table(
    "users",
    {"userid": BIGINT, "username": TEXT_255, "email": TEXT_255, "password": TEXT_255},
    key=("userid",),
)
ARTISTS = Table(
    "artists",
    {"artistid": BIGINT, "name": TEXT_255, "genre": TEXT_255},
    key=("artistid",),
)
ALBUMS = Table(
    "albums",
    {
        "albumid": BIGINT,
        "title": TEXT_255,
        "artistid": BIGINT,
        "genre": TEXT_255,
        "releasedate": DATE,
    },
    key=("albumid",),
    foreign_keys=(ForeignKey(("artistid",), ARTISTS),),
)
TRACKS = Table(
    "tracks",
    {
        "trackid": BIGINT,
        "title": TEXT_255,
        "artistid": BIGINT,
        "albumid": BIGINT,
        "playcount": INT,
        "duration": CLOCK,
        "releasedate": DATE,
    },
    key=("trackid",),
    foreign_keys=(ForeignKey(("artistid",), ARTISTS), ForeignKey(("albumid",), ALBUMS)),
)
PLAYLISTS = Table(
    "playlists",
    {"playlistid": BIGINT, "userid": BIGINT, "title": TEXT_255, "creationdate": DATE},
    key=("playlistid",),
    foreign_keys=(ForeignKey(("userid",), USERS),),
)
LIKES = Table(
    "likes",
    {"likeid": BIGINT, "userid": BIGINT, "trackid": BIGINT},
    key=("likeid",),
    foreign_keys=(ForeignKey(("userid",), USERS), ForeignKey(("trackid",), TRACKS)),
)
PREMIUM_FEATURES = Table(
    "premium_features",
    {"premium_feature_id": BIGINT, "name": TEXT_255},
    key=("premium_feature_id",),
)
PLANS = Table(
    "subscription_plans",
    {
        "subscription_plan_id": BIGINT,
        "name": TEXT_255,
        "price": MONEY,
        "description": TEXT,
    },
    key=("subscription_plan_id",),
)
PAYMENTS = Table(
    "payments",
    {
        "payment_id": BIGINT,
        "user_id": BIGINT,
        "amount": MONEY,
        "date": DATE,
        "subscription_plan_id": BIGINT,
        "method": TEXT_50,
    },
    key=("payment_id",),
    foreign_keys=(
        ForeignKey(("user_id",), USERS),
        ForeignKey(("subscription_plan_id",), PLANS),
    ),
)
SUBSCRIPTIONS = Table(
    "subscriptions",
    {"user_id": BIGINT, "plan_id": BIGINT, "start_date": DATE, "end_date": DATE},
    foreign_keys=(ForeignKey(("user_id",), USERS), ForeignKey(("plan_id",), PLANS)),
)

# Tables delivered as CSV files, in foreign key dependency order (parents first).
DELIVERED_TABLES = (
    USERS,
    ARTISTS,
    ALBUMS,
    TRACKS,
    PLAYLISTS,
    LIKES,
    PREMIUM_FEATURES,
    PLANS,
    PAYMENTS,
)

# Snapshot tables that have a primary key. Premium features are only available after a CSV delivery.
SNAPSHOT_TABLES = (USERS, ARTISTS, ALBUMS, TRACKS, PLAYLISTS, LIKES, PLANS, PAYMENTS)

# Feeds

PLAYS = Table(
    "plays",
    {
        "playid": BIGINT,
        "userid": BIGINT,
        "trackid": BIGINT,
        "playdate": DATE,
        "playcount": INT,
        "received_at": TIMESTAMP,
    },
    foreign_keys=(ForeignKey(("userid",), USERS), ForeignKey(("trackid",), TRACKS)),
)
ROUTINE_CALLS = Table(
    "routine_calls",
    {
        "seq": BIGINT,
        "routine": TEXT,
        "called_at": TIMESTAMP,
        "userid": BIGINT,
        "trackid": BIGINT,
        "albumid": BIGINT,
        "artistid": BIGINT,
        "playlistid": BIGINT,
        "plan_id": BIGINT,
        "amount": Domain("decimal(16,4)"),
        "method": TEXT,
        "email": TEXT,
        "name": TEXT,
        "title": TEXT,
        "genre": TEXT,
        "releasedate": DATE,
        "creationdate": DATE,
    },
    key=("seq",),
)
CSV_RECORDS = Table(
    "csv_records",
    {
        "record_id": BIGINT,
        "file_name": TEXT,
        "table_name": TEXT,
        "header_text": TEXT,
        "record_text": TEXT,
    },
    key=("record_id",),
)

# Star schema

_USER_VERSION = {
    "userid": BIGINT,
    "username": TEXT_255,
    "email": TEXT_255,
    "startdate": DATE,
    "enddate": DATE,
    "iscurrent": BOOLEAN,
}
DIM_USER = Table(
    "dim_user", _USER_VERSION, key=("userid", "startdate"), required=("enddate",)
)
DIM_USER_HISTORY = Table("dim_user_history", _USER_VERSION, key=("userid", "startdate"))
DIM_ARTIST = Table("dim_artist", ARTISTS.domains, key=("artistid",))
DIM_ALBUM = Table(
    "dim_album",
    {"albumid": BIGINT, "title": TEXT_255, "releasedate": DATE},
    key=("albumid",),
)
DIM_TRACK = Table(
    "dim_track",
    {
        "trackid": BIGINT,
        "title": TEXT_255,
        "playcount": INT,
        "duration": CLOCK,
        "artistid": BIGINT,
    },
    key=("trackid",),
)
DIM_TIME = Table(
    "dim_time",
    {
        "dateid": INT,
        "date": DATE,
        "month": INT,
        "quarter": INT,
        "year": INT,
        "day": INT,
    },
    key=("dateid",),
)
DIM_PLAN = Table(
    "subscription_plan",
    {"subscriptionplanid": BIGINT, "name": TEXT_255},
    key=("subscriptionplanid",),
)

TO_TRACK = ForeignKey(("trackid",), DIM_TRACK)
TO_DAY = ForeignKey(("dateid",), DIM_TIME)
TO_USER_VERSION = ForeignKey(("userid", "startdate"), DIM_USER_HISTORY)

FACT_STREAMING = Table(
    "fact_streaming",
    {"trackid": BIGINT, "playcount": BIGINT, "listeningtime": BIGINT},
    key=("trackid",),
    foreign_keys=(TO_TRACK,),
    sort_by=("trackid",),
)
FACT_SUBSCRIPTION = Table(
    "fact_subscription",
    {
        "payment_id": BIGINT,
        "userid": BIGINT,
        "startdate": DATE,
        "enddate": DATE,
        "iscurrent": BOOLEAN,
        "dateid": INT,
        "subscriptionplanid": BIGINT,
        "monthlyfee": MONEY,
    },
    key=("payment_id",),
    foreign_keys=(TO_USER_VERSION, TO_DAY),
    sort_by=("dateid", "userid"),
    cluster_by=("dateid",),
)
FACT_PLAYS = Table(
    "fact_plays",
    {
        "playid": BIGINT,
        "userid": BIGINT,
        "startdate": DATE,
        "trackid": BIGINT,
        "dateid": INT,
        "playcount": INT,
        "listeningtime": BIGINT,
        "playmonth": DATE,
    },
    key=("playid",),
    foreign_keys=(TO_TRACK, TO_DAY),
    partition_by=("playmonth",),
)

DIMENSIONS = (
    DIM_USER,
    DIM_USER_HISTORY,
    DIM_ARTIST,
    DIM_ALBUM,
    DIM_TRACK,
    DIM_TIME,
    DIM_PLAN,
)
STAR_TABLES = (*DIMENSIONS, FACT_STREAMING, FACT_SUBSCRIPTION, FACT_PLAYS)
