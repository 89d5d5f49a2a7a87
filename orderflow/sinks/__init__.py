"""Writers: keyed-record publishing and repeatable table loads."""
