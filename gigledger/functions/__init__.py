"""Row-level column expressions. All modules except ``markup`` run entirely in the JVM."""
