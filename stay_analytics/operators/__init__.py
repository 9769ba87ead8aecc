"""``DataFrame -> DataFrame`` analytics over listings and reviews.

Operators take DataFrames and keyword parameters and return a lazy
DataFrame. They never collect, print, cache or create a session.
"""
