SELECT strftime(attempted_at, '%d') AS day,
       coalesce(['Dini Hari', 'Pagi', 'Siang-Sore', 'Malam'][hour(attempted_at) // 6 + 1], 'Unknown') AS waktu,
       count(nullif(login_successful, false)) AS successful_logins,
       count(nullif(login_successful, true)) AS unsuccessful_logins
FROM login_attempts
GROUP BY ALL
