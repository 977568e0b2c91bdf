"""quire: Spark-native data jobs for a publishing site.

Posts, categories, comments, users, profiles, view events, comment form
submissions, back-office edits, moderation actions and media files are read
as whole tables (or streams) and turned into feeds, search results, reports,
quality findings, table changes and image thumbnails with the DataFrame API.
"""

__version__ = "0.1.0"
