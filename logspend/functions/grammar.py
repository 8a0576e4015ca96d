"""Line grammars, in Java regular-expression syntax, anchored at the start.

``\\z`` is used for "end of text": Java's ``$`` would also match before a
final line terminator.
"""

# Container runtime (CRI) line: <time> <stdout|stderr> <F|P> <payload>.
CRI_LINE = r"^\d{4}-\d{2}-\d{2}T\S+ (stdout|stderr) [FP] "
CRI_PARTS = r"^(\S+) (stdout|stderr) ([FP]) "

# klog header: severity letter and MMDD; the older rule set also needs HH:MM:SS.
KLOG = r"^[IWEF]\d{4} "
KLOG_TIMED = r"^[IWEF]\d{4} \d{2}:\d{2}:\d{2}"

# NCSA common/combined access line. The request must hold a method and a path.
ACCESS = r'^\S+ \S+ \S+ \[[^\]]+\] "\S+ \S+[^"]*" \d{3} \S+'
# Groups: 1 ip, 2 method, 3 path, 4 status, 5 the optional quoted pair, 6 user agent.
ACCESS_FIELDS = r'^(\S+) \S+ \S+ \[[^\]]+\] "(\S+) (\S+)[^"]*" (\d{3}) \S+( "[^"]*" "([^"]*)")?'

# Time of an access line, whatever its request holds, as in 10/Oct/2000:13:55:36 -0700.
ACCESS_TIME = r'^\S+ \S+ \S+ \[([^\]]+)\] "[^"]*" \d{3} \S+'

# Older rule set: any quoted request, even "-". Groups: 1 ip, 2 request,
# 3 status, 4 the optional quoted pair, 5 user agent.
ACCESS_LOOSE = r'^\S+ \S+ \S+ \[[^\]]+\] "[^"]*" \d{3} \S+'
ACCESS_LOOSE_FIELDS = r'^(\S+) \S+ \S+ \[[^\]]+\] "([^"]*)" (\d{3}) \S+( "[^"]*" "([^"]*)")?'

# Probe endpoints; sub-paths and queries count too.
HEALTH_PATH = r"^/(health|healthz|ready|livez|metrics)(\z|[/?])"
# Probe endpoints matched exactly by the older rule set, after cutting the query.
HEALTH_PATHS_EXACT = ("/health", "/healthz", "/ready", "/livez", "/metrics")
PROBE_AGENT = "kube-probe"

# Static assets: the target, query included, ends in one of these extensions.
STATIC_ASSET = r"\.(css|js|png|jpe?g|gif|ico|svg|woff2?)\z"
# Older rule set: extensions after cutting the query, or a /static/ prefix.
STATIC_EXTENSIONS_LOOSE = (".css", ".js", ".png", ".jpg", ".jpeg", ".gif", ".ico",
                           ".svg", ".woff", ".woff2", ".map", ".txt")
STATIC_PREFIX = "/static/"

LOGIN_PREFIX = "/login"
AUTH_SERVICE = "auth"

# ISO-8601 time: date, optional time with fraction, optional zone.
ISO_TIME = (r"^(\d{4})-(\d{2})-(\d{2})"
            r"(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:[.,](\d{1,9}))?)?)?)?"
            r"(Z|z|[+-]\d{2}(?::?\d{2})?)?\z")
