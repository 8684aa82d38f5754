"""DataFrame -> DataFrame operators over statuses, posts and ratings."""
