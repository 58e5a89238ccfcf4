from spinmart.cli import main

raise SystemExit(main())
