"""Text patterns and fixed values that define how proxy log lines are read.

The values here fix the meaning of every report, so they are kept together and
written out plainly.
"""

# A request line carries size, url and fullreqtime in that order. The greedy
# ``.*`` parts make the last usable occurrence of each key win, so a later
# ``filesize="..."`` or ``redirect_url="..."`` gives the value. The strict
# reading needs a space after the url's closing quote.
STRICT_REQUEST = r'.*size="(.*?)".*url="(.*?)" .*fullreqtime="(.*?)".*'

# The tolerant reading matches the whole line and captures the domain directly:
# the text between ``http://`` or ``https://`` and the next ``/``.
LENIENT_REQUEST = r'.*size="(.*?)".*url="(?:http|https)://(.*?)/.*".*fullreqtime="(.*?)".*'

# The same whole-line match with less backtracking: after the domain's "/",
# if any later quote is followed by a usable fullreqtime, the first quote is
# too, and the greedy part before fullreqtime still picks the same (last)
# occurrence, so every capture is unchanged. The class leaves out the line
# terminators that ``.`` does not match, so the two agree on any text.
LENIENT_REQUEST_FIRST_QUOTE = (
    r'.*size="(.*?)".*url="(?:http|https)://(.*?)/[^"\r\n\u0085\u2028\u2029]*".*fullreqtime="(.*?)".*'
)

# Domain of a url for the strict reading: the text after a lower-case
# ``http://`` or ``https://`` up to the next ``/``; no match gives ''.
URL_DOMAIN = r"^https?://([^/]*)/"

# Saved summaries separate their fields by two pipes; readers treat any run of
# pipes as one separator and ignore leading and trailing pipes.
SUMMARY_SEPARATOR = "||"
PIPE_RUN = r"\|+"

# Label written for a summary whose domain is null or empty.
UNKNOWN_SITE = "unknwsite"

# Header of a request line: ``yyyy:MM:dd-HH:mm:ss <gateway> <process>[<pid>]: ``.
HEADER_TIME_FORMAT = "yyyy:MM:dd-HH:mm:ss"
HEADER = r"^(\d{4}:\d{2}:\d{2}-\d{2}:\d{2}:\d{2}) ([^ \[]+) ([^ \[]+)\[(\d+)\]: "

# One ``key="value"`` pair after white space; values hold no double quote.
KEY_VALUE = r'\s([A-Za-z0-9_-]+)="([^"]*)"'

# Size units: scale letter, divisor and the suffix the strict report appends.
# Any other scale (lower case and null included) keeps bytes and appends "b".
SIZE_UNITS = {"K": (1024.0, "Kb"), "M": (1024.0**2, "Mb"), "G": (1024.0**3, "Gb")}
BYTES_SUFFIX = "b"

# Token that marks the organisation's own traffic in the stored tables. Only the reports
# over those tables fall back on it; whatever takes lines or log files asks for the token.
DEFAULT_EXCLUDE_TOKEN = "velmora"
DEFAULT_EXCLUDE_PATTERN = ".*velmora.*"
DEFAULT_TOP_N = 10
DEFAULT_SHARDS = 10
