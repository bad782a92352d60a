"""Routine names and call outcomes. Callers depend on these exact strings."""

ADD_LIKE = "add_like"
REMOVE_LIKE = "remove_like"
PROCESS_PAYMENT = "process_payment"
CREATE_ALBUM = "create_new_album"
CREATE_ARTIST = "create_new_artist"
DELETE_ALBUM = "delete_album"
DELETE_ARTIST = "delete_artist"
UPDATE_EMAIL = "update_user_email"
RENAME_PLAYLIST = "update_playlist_title"
CREATE_PLAYLIST = "create_new_playlist"
MOVE_TRACK = "add_track_to_album"
CHECK_STATUS = "check_subscription_status"

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
NOT_FOUND = "not found"
REJECTED = "rejected"
UNKNOWN_ROUTINE = "unknown routine"

# Response messages for the like, payment and status routines.
ALREADY_LIKED = "User already liked this track."
NO_LIKE = "No like was found for this user and track combination."
SUBSCRIBED = "Payment accepted and subscription updated."
PLAN_NOT_FOUND = "Payment accepted but the plan was not found."
NO_SUBSCRIPTION = "No active subscription"
EXPIRED = "Subscription expired"
ACTIVE = "Subscription active"
