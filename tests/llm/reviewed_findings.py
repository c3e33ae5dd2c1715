"""Hand-labelled examples from code, config files and prose. Each secret is delimited by « and ».

All credentials here are fake and exist only for the tests.
"""

LEAKED_SECRETS = (
    "MYSQL_ROOT_PASSWORD: «rootpass42»\n    MYSQL_DATABASE: shop",
    "spring.datasource.password=«Tr0ub4dor&3»\nspring.jpa.show-sql=true",
    "SMTP_PASS=«sunflower»\nSMTP_PORT=587",
    "docker run -e POSTGRES_PASSWORD=«letmein99» -p 5432:5432 postgres",
    "conn = psycopg2.connect(host='db', user='etl', password='«Autumn#2019»')",
    "$config['db_password'] = '«qwerty2020»';",
    "redis://:«p4ssw0rdX9»@cache.invalid:6379/0",
    "mongodb+srv://reporting:«bluewhale»@cluster0.invalid/test",
    'const STRIPE_SECRET = "«sk_live_' '4fQz81LmXv0TbNw7RcY2eHd5»";',
    "SECRET_KEY = '«k3v!9z@x_q7$w2m#e8r&t5y^u1i*o6p»'",
    'wpa_passphrase="«purple monkey dishwasher»"',
    '{"username": "maria", "password": "«ilovepizza»"}',
    "x-api-key: «7c1e9b04d2a85f36e0b7c4d19a2f8e53»\naccept: */*",
    "curl 'https://maps.invalid/geo?key=«Zk3Pq8Rw1Ty6Ux9Vb2Nc5Md7»&q=oslo'",
    "Login with user bob and password: «Spring2024!» before Friday.",
    "Server=db1;Database=hr;User Id=app;Password=«N0tS0S3cure»;",
    "[client]\nuser     = backup\npassword = «b4ckup_2017»\n",
    "  client_secret: «9f8Kq2Lx7Vn4Bw1Zr6Tm3Yp5»\n  scope: read",
    "headers = {'Authorization': 'Bearer «mF9xB54JqM2vT7cL0pRz8WdK3nHy»'}",
    "mysqldump -u root --password=«dump3r2016» shop > shop.sql",
    "os.environ['OPENWEATHER_KEY'] = '«b6907d289e10d714a6e88b30761fae22»'",
    ":password => '«trustno1»',",
    "the bot token is «xoxb-" "204918375521-Hq7Lm2Zt9Vc4Xr8Bn1Kd6Ws3» so keep it safe",
    'keystorePassword := "«Andr0idRelease»"',
    "JWT_SECRET=«thequickbrownfox»\n",
)

NON_SECRETS = (
    "password = getpass.getpass()\n",
    "token = self.tokens[self.position]\n",
    "rows.sort(key=operator.itemgetter(1))\n",
    "best = max(scores, key=lambda pair: pair[1])\n",
    "def connect(host, user, password=default_password):\n",
    "const apiKey = process.env.API_KEY;\n",
    "    password: string;\n",
    "secret = base64.b64decode(encoded)\n",
    "self.auth = HTTPBasicAuth(user, password)\n",
    "password = request.form['password']\n",
    "primary_key = 'customer_number'\n",
    '{"key": "background-color", "value": "red"}',
    '"password": "Please enter a password",',
    "POSTGRES_PASSWORD=${POSTGRES_PASSWORD}\n",
    "token: ${{secrets.GITHUB_TOKEN}}\n",
    "api_key = '<insert-api-key>'\n",
    "postgres://user:password@localhost/db",
    "Her secret: consistency and a good night's sleep.",
    "Answer key: photosynthesis, respiration and osmosis.",
    "They closed the mountain pass: avalanches were likely.",
    "It was only a token: something to remember them by.",
    "git checkout 9fceb02d0ae598e95dc970b74767f19372d61af8",
    '"integrity": "sha512-Xk2pQ7vLm9Rz4TcB8nWd1YhF6sJe3UaG0oKi5N=="',
    "https://news.invalid/2021/03/14/city-council-approves-budget",
    "Tracking number 1Z999AA10123456784 was delivered.",
    "class AbstractSingletonProxyFactoryBean extends Object",
    "ssl_certificate_key: /etc/ssl/private/server.pem\n",
    "key = hashlib.sha256(data).hexdigest()\n",
    "next_token = response.next_page\n",
    "eos_token = '<|endoftext|>'\n",
)
