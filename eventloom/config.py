"""Names that identify streams and event kinds on the bus.

They are defaults: every operator that filters on them takes them as
parameters, so another deployment can pass its own.
"""

# CloudEvents spec version accepted by every load.
SPEC_VERSION = "1.0"

# Topic carrying gateway and proxy events.
GATEWAY_TOPIC = "gateway.events.v1"

# Activity and compliance topics; a topic must match the whole pattern.
ACTIVITY_TOPIC_PATTERN = r"app\.(activity|compliance)\..*"

# Event types on the gateway topic.
RESPONSE_TYPE = "dev.gateway.response.v1"
REQUEST_TYPE = "dev.gateway.request.v1"
TOOL_CALL_TYPE = "dev.gateway.tool_call.v1"
CATALOGUE_TYPE = "dev.gateway.tool_catalogue.v1"

# Tenant given to proxy tool calls made without a token.
UNATTRIBUTED_TENANT = "(unattributed)"

# Observers of a tool call, and the value of a merged row.
OBSERVERS = ("proxy", "gateway")
BOTH = "both"

# Admitted tool-call outcomes.
OUTCOMES = ("ok", "tool_error", "timeout", "unreachable", "blocked", "no_result")

# Outcomes that count as a failure of the tool itself.
FAILURE_OUTCOMES = ("tool_error", "timeout", "unreachable")

# Delay declared as watermark on the ingest streams; rows later than this are
# still loaded, it only labels them late.
WATERMARK_DELAY = "2 minutes"
WATERMARK_SECONDS = 120

# Micro-batch trigger interval of every stream.
TRIGGER_INTERVAL = "30 seconds"

# How far apart a stored sighting may lie from an incoming one and still pair.
MERGE_WINDOW_SECONDS = 86400

# Tolerance of the cost bound and of the cache cost audit, in USD.
COST_TOLERANCE_USD = 1e-9

# Look-back of the hourly tool-call rollup refresh.
ROLLUP_LOOKBACK_HOURS = 4
