"""Trending-video pipeline: ingests daily chart files and recommends a category for a new channel."""
