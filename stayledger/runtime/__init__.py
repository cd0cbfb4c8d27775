"""Services of the running application: the session, size and skew checks, files and scratch space."""
