"""Structured Streaming: keeping the posts table and totals over it current from landed status files."""

from postlens.streaming.posts import PostsStream, status_stream
from postlens.streaming.totals import StreamedTotals

__all__ = ["PostsStream", "StreamedTotals", "status_stream"]
